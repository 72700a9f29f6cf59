"""Jobs that run the consumer and optionally compute the index downstream.

Each job uses its own consumer folder under ``output``, so jobs that share an output never resume
from each other's checkpoints.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.readings import list_length, quantity_sum
from pacegrid.functions.sums import try_cast_bigint
from pacegrid.operators.relational import outer_join_all, null_safe_join, union_tagged
from pacegrid.operators.upsert import FIRST_VERSION_COLUMN, LAST_VERSION_COLUMN
from pacegrid.plans.daily import daily_results_table, compute_daily_index
from pacegrid.plans.density import regional_density
from pacegrid.plans.index import TOTAL_COLUMNS, index_with_indicators, publish_result
from pacegrid.sources.day_table import collect_distinct_days
from pacegrid.sources.tables import Source, open_tables
from pacegrid.storage import (
    Location,
    checkpoint,
    join_path,
    is_complete,
    materialize,
    resolve_output_folder,
)
from pacegrid.streaming.consumer import QUARANTINE, Consumer
from pacegrid.streaming.messages import (
    ACTIVITIES,
    FACILITIES,
    TOPICS,
    Topic,
    document_total,
)
from pacegrid.streaming.runner import StreamConfig


def _ingest(
    spark: SparkSession,
    source: Source,
    output: Location | None,
    pace: StreamConfig,
    topic: Topic,
) -> DataFrame:
    folder = join_path(resolve_output_folder(spark, output), f"{topic.name}_consumer")
    consumer = Consumer(open_tables(spark, source), folder, [topic])
    consumer.run(pace)
    return consumer.collection(topic).read()


def ingest_activities(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Upsert activity messages into a copy of the stored documents and summarize each document.

    Documents are keyed by city, type and time. A later message replaces the entire readings array
    and leaves other fields unchanged. Totals that overflow a bigint are null.
    """
    return _ingest(spark, source, output, pace, ACTIVITIES).select(
        "doc_id",
        *ACTIVITIES.key,
        "day",
        "region",
        list_length().alias("readings"),
        try_cast_bigint(quantity_sum()).alias("total_quantity"),
    )


def ingest_accesses(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Upsert facility messages into a copy of the stored documents and return all documents.

    Documents are keyed by city, place and time. A later message updates only ``accesses``.
    """
    documents = _ingest(spark, source, output, pace, FACILITIES)
    return documents.select(
        "doc_id", *FACILITIES.key, "day", *FACILITIES.header, "accesses"
    )


def _read_stored_documents(consumer: Consumer) -> DataFrame:
    collections = {topic.name: consumer.collection(topic).read() for topic in TOPICS}
    return union_tagged(collections, "topic").withColumn("total", document_total())


def consumption_report(consumer: Consumer) -> DataFrame:
    """Summarize stored data per topic and day: distinct message count, document count and total."""
    message_count = F.count_distinct("partition_no", "offset_no").alias("messages")
    totals = F.count("*").alias("documents"), F.sum("total").alias("total")
    received = consumer.inbox(ACTIVITIES.name, FACILITIES.name).groupBy("topic", "day")
    stored = _read_stored_documents(consumer).groupBy("topic", "day")
    return null_safe_join(
        received.agg(message_count), stored.agg(*totals), ["topic", "day"]
    )


def partition_report(consumer: Consumer) -> DataFrame:
    """Summarize stored data per topic partition: next offset and record counts by outcome."""
    partition_key = ["topic", "partition_no"]
    documents = _read_stored_documents(consumer)
    deliveries = consumer.inbox(ACTIVITIES.name, FACILITIES.name, QUARANTINE)
    records = (
        deliveries.select(*partition_key, "offset_no", "reason")
        .distinct()
        .groupBy(*partition_key)
    )

    def group_by_source_partition(version_col: str):
        partition_no = F.col(version_col)["partition_no"]
        return documents.filter(partition_no.isNotNull()).groupBy(
            "topic", partition_no.alias("partition_no")
        )

    metric_dfs = [
        records.agg(
            (F.max("offset_no") + 1).alias("next_offset"),
            F.count("reason").alias("rejected"),
            F.count("*").alias("records"),
        ),
        group_by_source_partition(FIRST_VERSION_COLUMN).agg(
            F.count("*").alias("inserted")
        ),
        group_by_source_partition(LAST_VERSION_COLUMN).agg(
            F.count("*").alias("current_docs"), F.sum("total").alias("current_total")
        ),
    ]
    updated = (F.col("records") - F.col("rejected") - F.col("inserted")).alias(
        "updated"
    )
    metric_cols = (
        "next_offset",
        "rejected",
        "inserted",
        updated,
        "current_docs",
        "current_total",
    )
    return (
        outer_join_all(metric_dfs, partition_key)
        .fillna(0)
        .select(*partition_key, *metric_cols)
    )


def live_consumer(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: StreamConfig = StreamConfig(every="10 seconds"),
) -> DataFrame:
    """Consume both topics continuously and return a per-partition report on shutdown.

    The consumer runs, even when idle, until ``pace.keep_on`` returns, then finishes its current
    batch. The report contains each partition's ``next_offset``, its ``rejected``, ``inserted`` and
    ``updated`` record counts, and the count and total of the documents whose current version came
    from that partition.
    """
    folder = join_path(resolve_output_folder(spark, output), "live_consumer")
    consumer = Consumer(open_tables(spark, source), folder)
    consumer.run(pace)
    return partition_report(consumer)


def consumer_restart(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: StreamConfig = StreamConfig(batches=2, stop_after=1),
) -> DataFrame:
    """Test checkpoint recovery: consume both topics into empty collections, stop, then resume.

    The first run stops as configured by ``pace``, and the second resumes from the checkpoint. The
    report matches that of an uninterrupted run.
    """
    folder = join_path(resolve_output_folder(spark, output), "drill_consumer")
    consumer = Consumer(open_tables(spark, source), folder, from_stored=False)
    consumer.run(pace)
    consumer.run(replace(pace, stop_after=None))
    return consumption_report(consumer)


def topics_to_index(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Run end to end: consume both topics, then publish the index of the merged collections.

    Every stage is idempotent, so repeating the call completes an interrupted run.
    """
    output = resolve_output_folder(spark, output)
    consumer = Consumer(open_tables(spark, source), join_path(output, "index_consumer"))
    consumer.run(pace)
    full_index = index_with_indicators(consumer.merged_tables())
    index = checkpoint(
        full_index.select("region", *TOTAL_COLUMNS, "index_value", "as_of")
    )
    publish_result(index, output)
    return index


def stream_daily_index(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally update the stored daily index as messages and late corrections arrive.

    A correction can change a day's value range, and therefore every region's index. After each
    batch, only the affected days are recomputed from the collections.

    The table is stored next to the streaming checkpoint so that batch jobs cannot silently modify
    it. To serve it, pass ``<output>/daily_index_consumer`` to ``index_lookup``.
    """
    tables = open_tables(spark, source)
    consumer = Consumer(
        tables, join_path(resolve_output_folder(spark, output), "daily_index_consumer")
    )
    results = daily_results_table(spark, consumer.folder)
    density = materialize(regional_density(tables))
    if not is_complete(spark, results.path):
        results.write(compute_daily_index(tables, density=density))

    def refresh_affected_days(messages: DataFrame) -> None:
        # Messages may span any number of days, but only days with search data have an index.
        join_condition = F.col("day") == F.col("search_date")
        if days := collect_distinct_days(
            messages.join(tables["search_interest"], join_condition, "left_semi")
        ):
            results.write(
                compute_daily_index(consumer.merged_tables(days), days, density), days
            )

    consumer.run(pace, after_batch=refresh_affected_days)
    return results.read()
