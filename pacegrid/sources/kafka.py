"""Kafka source and sink. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum number of records per micro-batch. The rest are deferred to later batches.
RECORDS_PER_BATCH = 5_000_000


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``topic_records`` schema."""
    unix_epoch = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    return kafka_df.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.timestamp_add("MICROSECOND", F.unix_micros("timestamp"), unix_epoch).alias(
            "broker_time"
        ),
        F.col("value").cast("string").alias("payload"),
    )


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], **options: str
) -> DataFrame:
    """Stream ``topic_records``, starting from the earliest offsets unless a checkpoint exists."""
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(RECORDS_PER_BATCH),
        **options,
    }
    return to_topic_records(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def write_to_kafka(
    messages_df: DataFrame, bootstrap_servers: str, **options: str
) -> None:
    """Write rows of ``topic``, ``key`` and ``value`` to Kafka. A failed send fails the job."""
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": "all",
        **options,
    }
    messages_df.write.format("kafka").options(**kafka_options).save()
