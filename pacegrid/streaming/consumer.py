"""Consumer that validates messages and upserts them into day-partitioned collections.

A consumer's folder contains:

- ``inbox/route=<topic>`` and ``inbox/route=quarantine``: all records, decoded once and partitioned
  by batch. The data is immutable once its batch completes.
- ``activities`` and ``facilities``: the collections, as journaled tables. Corrections are appended,
  and a day partition is compacted only after enough have accumulated.
- ``progress``: the streaming checkpoint, which tracks the read position in the log.

There is no watermark or state store. Corrections are applied however late they arrive, and the
collections themselves hold the state.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacegrid.functions.days import Days, utc_day
from pacegrid.operators.relational import create_empty_df
from pacegrid.operators.upsert import (
    FIRST_VERSION_COLUMN,
    LAST_VERSION_COLUMN,
    with_version_columns,
    upsert_by_key,
)
from pacegrid.parallel import run_concurrently, meanwhile
from pacegrid.schemas import READINGS_SCHEMA, TABLE_SCHEMAS
from pacegrid.sources.journaled_table import JournaledTable
from pacegrid.sources.tables import Tables
from pacegrid.storage import join_path, exists, replace_partitions
from pacegrid.streaming.messages import (
    MESSAGE_VERSION_SCHEMA,
    RECORD_KEY,
    TOPICS,
    Topic,
    initial_version,
    decode_records,
    with_message_version,
)
from pacegrid.streaming.runner import StreamConfig, open_stream, run_batches

QUARANTINE = "quarantine"

_INBOX_SCHEMA = f"""
    {TABLE_SCHEMAS["topic_records"]}, reason string, epoch_s double, city_code bigint, region string,
    activity_type string, activity {READINGS_SCHEMA}, place_id bigint, typology string, accesses double,
    day date"""


@dataclass(frozen=True)
class Consumer:
    """Consumes ``topics`` from ``topic_records`` into ``folder``.

    Collections are seeded with the documents in ``tables``, or start empty if ``from_stored`` is
    False.
    """

    tables: Tables
    folder: str
    topics: Sequence[Topic] = TOPICS
    from_stored: bool = True

    def inbox(self, *routes: str, batch_id: int | None = None) -> DataFrame:
        """Read one row per delivery for the given topics or ``QUARANTINE``, optionally by batch."""
        spark = self.tables.spark
        subdirs = [] if batch_id is None else [f"batch_id={batch_id}"]
        paths = (
            join_path(self.folder, "inbox", f"route={route}", *subdirs)
            for route in routes
        )
        if existing := [path for path in paths if exists(spark, path)]:
            return spark.read.schema(_INBOX_SCHEMA).parquet(
                *existing, recursiveFileLookup=True
            )
        return create_empty_df(spark, _INBOX_SCHEMA)

    def rejected(self) -> DataFrame:
        """Return deduplicated quarantined records with their rejection reason and raw payload."""
        return (
            self.inbox(QUARANTINE).select(*RECORD_KEY, "reason", "payload").distinct()
        )

    def collection(self, topic: Topic) -> JournaledTable:
        """Return a topic's document table, with version columns for the header and payload."""
        version_ddl = f"{FIRST_VERSION_COLUMN} {MESSAGE_VERSION_SCHEMA}, {LAST_VERSION_COLUMN} {MESSAGE_VERSION_SCHEMA}"
        schema = StructType.fromDDL(
            f"{TABLE_SCHEMAS[topic.table]}, {version_ddl}, day date"
        )
        key = ["day", *topic.key]

        def upsert(df: DataFrame) -> DataFrame:
            return upsert_by_key(df, key, ["doc_id", *topic.header], [topic.payload])

        return JournaledTable(
            self.tables.spark, join_path(self.folder, topic.name), schema, key, upsert
        )

    def merged_tables(self, days: Days | None = None) -> Tables:
        """Return the input tables with the stored collections replaced by the current ones."""
        merged = {
            topic.table: self.collection(topic).read(days) for topic in self.topics
        }
        return self.tables.replace(**merged)

    def run(
        self,
        config: StreamConfig,
        after_batch: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Consume from the last checkpoint, passing valid messages per batch to ``after_batch``."""
        spark = self.tables.spark
        checkpoint_dir = join_path(self.folder, "progress")

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            routed = batch.hint("rebalance", "route")
            inbox_path = join_path(self.folder, "inbox")
            replace_partitions(routed, inbox_path, "route", f"batch_id={batch_id}")
            init_future.result()
            run_concurrently(
                spark, lambda topic: self._merge(topic, batch_id), self.topics
            )
            if after_batch:
                after_batch(
                    self.inbox(
                        *(topic.name for topic in self.topics), batch_id=batch_id
                    )
                )

        with meanwhile(
            spark, lambda: run_concurrently(spark, self._start, self.topics)
        ) as init_future:
            records = open_stream(self.tables, "topic_records", checkpoint_dir, config)
            run_batches(self._routed(records), checkpoint_dir, config, process_batch)

    def _start(self, topic: Topic) -> None:
        if self.from_stored:
            stored = with_version_columns(self.tables[topic.table], initial_version())
            self.collection(topic).start(stored.withColumn("day", utc_day()))

    def _merge(self, topic: Topic, batch_id: int) -> None:
        messages = with_message_version(self.inbox(topic.name, batch_id=batch_id))
        self.collection(topic).apply(
            messages.withColumn("doc_id", topic.doc_id()), batch_id
        )

    def _routed(self, records: DataFrame) -> DataFrame:
        """Decode records and add their inbox route. Only rejected records keep the raw payload."""
        excluded_topics = [topic.name for topic in TOPICS if topic not in self.topics]
        is_rejected = F.col("reason").isNotNull()
        return decode_records(
            records.filter(~F.col("topic").isin(excluded_topics))
        ).withColumns(
            {
                "payload": F.when(is_rejected, F.col("payload")),
                "route": F.when(is_rejected, QUARANTINE).otherwise(F.col("topic")),
            }
        )
