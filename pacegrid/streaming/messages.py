"""Definitions of the activities and facilities topics, with record validation and decoding."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacegrid.functions.days import utc_day
from pacegrid.functions.readings import list_length, quantity_count, quantity_sum
from pacegrid.functions.strict_json import (
    decode_json,
    null_unless_json_string,
    is_json_object,
)
from pacegrid.functions.text import build_record_key
from pacegrid.operators.relational import with_pushdown_barrier
from pacegrid.operators.upsert import with_version_columns
from pacegrid.schemas import READINGS_SCHEMA

# Deduplication key: deliveries that match on these columns are duplicates of the same record.
RECORD_KEY = ("topic", "partition_no", "offset_no")

# Messages have no key, so these columns define their order across partitions.
MESSAGE_ORDER = ("broker_time", "partition_no", "offset_no")
MESSAGE_VERSION_SCHEMA = (
    "struct<broker_time: timestamp_ntz, partition_no: bigint, offset_no: bigint>"
)


@dataclass(frozen=True)
class Topic:
    """A topic and the mapping from its messages to documents in ``table``.

    Documents are keyed by the ``subject`` columns and the event time. The first message for a key
    sets the ``header`` columns, and each later one overwrites the ``payload`` column.
    """

    name: str
    table: str
    message_schema: str
    subject: tuple[str, ...]
    header: tuple[str, ...]
    payload: str

    @property
    def key(self) -> tuple[str, ...]:
        """The columns that identify a document."""
        return (*self.subject, "epoch_s")

    def decode(self, payload: Column) -> Column:
        """Parse a payload into a struct, or null if invalid. Optional header fields are not checked."""
        return decode_json(payload, self.message_schema, unchecked=self.header)

    def doc_id(self) -> Column:
        """Build the ID of a new document, which is also its message key when published."""
        return build_record_key(self.subject, "epoch_s", self.name)


ACTIVITIES = Topic(
    name="activities",
    table="activity_docs",
    message_schema=f"""
        timestamp double NOT NULL, city_code bigint NOT NULL, type string NOT NULL,
        activity {READINGS_SCHEMA} NOT NULL""",
    subject=("city_code", "activity_type"),
    header=("region",),
    payload="activity",
)

FACILITIES = Topic(
    name="facilities",
    table="access_docs",
    message_schema="""
        timestamp double NOT NULL, city_code bigint NOT NULL, id bigint NOT NULL,
        accesses double NOT NULL""",
    subject=("city_code", "place_id"),
    header=("typology", "region"),
    payload="accesses",
)

TOPICS = (ACTIVITIES, FACILITIES)


def matches_topic(topic: Topic) -> Column:
    """Return a predicate for records that belong to ``topic``."""
    return F.col("topic") == topic.name


def decode_records(records: DataFrame) -> DataFrame:
    """Add the decoded message fields to valid records and a rejection ``reason`` to invalid ones.

    The reasons are ``unknown_topic``, ``bad_json`` (not exactly one JSON object) and ``bad_field``
    (violates the topic's schema). Invalid records never raise an error. Fields use the document
    column names; region and typology are optional, and null unless they are strings.
    """
    payload = F.col("payload")
    parsed_by_topic = {
        topic.name: F.when(matches_topic(topic), topic.decode(payload))
        for topic in TOPICS
    }
    activity = F.col(ACTIVITIES.name)
    facility = F.col(FACILITIES.name)
    reason = (
        F.when(activity.isNotNull() | facility.isNotNull(), None)
        .when(~F.col("topic").isin(list(parsed_by_topic)), "unknown_topic")
        .when(is_json_object(payload), "bad_field")
        .otherwise("bad_json")
    )
    fields = {
        "reason": reason,
        "epoch_s": F.coalesce(activity["timestamp"], facility["timestamp"]),
        "city_code": F.coalesce(activity["city_code"], facility["city_code"]),
        "region": null_unless_json_string(
            F.coalesce(activity["region"], facility["region"]), payload, "region"
        ),
        "activity_type": activity["type"],
        "activity": activity["activity"],
        "place_id": facility["id"],
        "typology": null_unless_json_string(facility["typology"], payload, "typology"),
        "accesses": facility["accesses"],
    }
    decoded = (
        with_pushdown_barrier(records, **parsed_by_topic)
        .withColumns(fields)
        .drop(*parsed_by_topic)
    )
    return decoded.withColumn("day", utc_day())


def valid_messages(records: DataFrame, *topics: Topic) -> DataFrame:
    """Return the valid, decoded messages of ``topics`` without deduplicating redeliveries."""
    subscribed = records.filter(F.col("topic").isin([topic.name for topic in topics]))
    return (
        decode_records(subscribed)
        .filter(F.col("reason").isNull())
        .drop("reason", "payload")
    )


def with_message_version(messages: DataFrame) -> DataFrame:
    """Add the version columns required by ``upsert_by_key``, based on message order."""
    return with_version_columns(messages, F.struct(*MESSAGE_ORDER))


def initial_version() -> Column:
    """Return the version for documents that predate the log. Its null fields sort first."""
    return F.struct(*(F.lit(None).alias(name) for name in MESSAGE_ORDER)).cast(
        MESSAGE_VERSION_SCHEMA
    )


def with_list_summary(documents: DataFrame) -> DataFrame:
    """Replace the ``activity`` array with its length and the count and sum of its quantities."""
    summary_cols = {
        "list_length": list_length(),
        "quantities": quantity_count(),
        "total_quantity": quantity_sum(),
    }
    return documents.withColumns(summary_cols).drop("activity")


def document_total() -> Column:
    """Return a document's total as a double: facility accesses or summed activity quantities."""
    return F.when(matches_topic(FACILITIES), F.col("accesses")).otherwise(
        quantity_sum().cast("double")
    )
