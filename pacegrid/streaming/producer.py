"""Publish table rows as keyed JSON messages.

Messages are first written to ``outbox/<topic>`` in the output folder, which serves as the topic
when there is no broker. If ``kafka_servers`` is set, they are then forwarded to Kafka. Each message
is keyed by its target document ID, so its corrections stay ordered within one partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.days import midnight_epoch
from pacegrid.functions.strict_json import encode_json
from pacegrid.operators.ordering import RANGE_PARTITION_COLUMN, assign_range_partitions
from pacegrid.operators.sampling import repeat_rows
from pacegrid.parallel import repartition_small_scan
from pacegrid.plans.devices import union_device_feeds
from pacegrid.sources import kafka
from pacegrid.sources.tables import Source, open_tables
from pacegrid.storage import (
    Location,
    join_path,
    materialize,
    resolve_output_folder,
    overwrite_table,
)
from pacegrid.streaming.messages import ACTIVITIES, FACILITIES, Topic, decode_records

_READING_COLUMNS = ("device", "quantity")


def publish(
    messages: DataFrame, topic: Topic, output: str, kafka_servers: str | None
) -> DataFrame:
    """Publish rows with ``message_key`` and ``payload`` columns, and return the outbox table."""
    topic_messages = messages.withColumn("topic", F.lit(topic.name))
    outbox = overwrite_table(topic_messages, join_path(output, "outbox", topic.name))
    if kafka_servers:
        records = outbox.select("topic", "message_key", "payload").toDF(
            "topic", "key", "value"
        )
        kafka.write_to_kafka(records, kafka_servers)
    return outbox


def _encode_in_one_pass(readings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sorted_readings = F.sort_array(F.collect_list(F.struct(*_READING_COLUMNS)))
    # Partial aggregation does not shrink collected lists, so shuffle before aggregating.
    return (
        readings.repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("readings"),
            F.try_sum("quantity").alias("total_quantity"),
            F.to_json(sorted_readings).alias("activity"),
        )
    )


def _concat_slices(
    fragments: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    sorted_fragments = F.sort_array(F.collect_list(F.struct(*order_cols, "activity")))[
        "activity"
    ]
    return fragments.groupBy(*group_cols).agg(
        F.sum("readings").alias("readings"),
        F.try_sum("total_quantity").alias("total_quantity"),
        F.array_join(sorted_fragments, ",").alias("activity"),
    )


def _encode_in_slices(readings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pre-aggregate duplicate readings, encode each range partition, and concatenate the JSON."""
    reading_counts = readings.groupBy(*group_cols, *_READING_COLUMNS).agg(
        F.count("*").alias("readings"), F.try_sum("quantity").alias("total_quantity")
    )
    reading_json = F.to_json(F.struct(*_READING_COLUMNS))
    duplicates_json = F.repeat(
        F.concat(F.lit(","), reading_json), F.col("readings") - 1
    )
    fragments = assign_range_partitions(
        reading_counts, [*group_cols, *_READING_COLUMNS]
    )
    fragments = fragments.withColumn(
        "activity", F.concat(reading_json, duplicates_json)
    )
    combined = _concat_slices(
        _concat_slices(
            fragments, [RANGE_PARTITION_COLUMN, *group_cols], _READING_COLUMNS
        ),
        group_cols,
        [RANGE_PARTITION_COLUMN],
    )
    return combined.withColumn("activity", F.concat(F.lit("["), "activity", F.lit("]")))


def aggregate_readings_to_json(
    readings: DataFrame, skewed_keys: DataFrame
) -> DataFrame:
    """Aggregate each group into a ``readings`` count, a total and an ``activity`` JSON array.

    The array is sorted by device and quantity. The columns of ``skewed_keys`` define the grouping
    key, and its rows list the groups to sort and encode across multiple tasks, so that their final
    task only concatenates JSON fragments. ``readings`` is scanned once.
    """
    group_cols = skewed_keys.columns
    readings = readings.select(*group_cols, *_READING_COLUMNS)
    if skewed_keys.isEmpty():
        return _encode_in_one_pass(readings, group_cols)
    flagged = readings.join(
        skewed_keys.withColumn("crowded", F.lit(True)), group_cols, "left"
    )
    partitioned = materialize(flagged.fillna({"crowded": False}), "crowded")
    unskewed = partitioned.filter(~F.col("crowded"))
    skewed = partitioned.filter("crowded")
    return _encode_in_one_pass(unskewed, group_cols).unionByName(
        _encode_in_slices(skewed, group_cols)
    )


def publish_activity_messages(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    kafka_servers: str | None = None,
    readings_per_task: int = 100_000,
) -> DataFrame:
    """Aggregate the device logs into one message per municipality, day and type, and publish them.

    Readings without a date or a known city are written to ``unpublished_readings``. The logs are
    scanned twice: once to find those readings and any group larger than ``readings_per_task``, and
    once to encode the messages.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    cities = tables["municipalities"].select(
        F.col("istat").alias("city_code"), "region"
    )
    readings = union_device_feeds(spark, tables)
    key_cols = ["city_code", "log_date", "activity_type"]
    join_condition = F.col("log_date").isNotNull() & (
        F.col("city_code") == F.col("istat")
    )
    joined = readings.join(
        tables["municipalities"].select("istat"), join_condition, "left"
    )
    unmatched_struct = F.when(
        F.col("istat").isNull(), F.struct(*_READING_COLUMNS)
    ).alias("stray")
    is_unmatched = F.col("stray").isNotNull()
    counts = joined.groupBy(*key_cols, unmatched_struct).count()
    unmatched_or_skewed = materialize(
        counts.filter(is_unmatched | (F.col("count") > readings_per_task))
    )
    unmatched_readings = repeat_rows(
        unmatched_or_skewed.filter(is_unmatched).select("*", "stray.*")
    )
    overwrite_table(
        unmatched_readings.select(readings.columns),
        join_path(output, "unpublished_readings"),
    )

    header = encode_json(
        timestamp=F.col("epoch_s"),
        city_code=F.col("city_code"),
        region=F.col("region"),
        type=F.col("activity_type"),
    )
    payload = F.concat(
        F.rtrim(header, F.lit("}")), F.lit(',"activity":'), "activity", F.lit("}")
    )
    messages = (
        aggregate_readings_to_json(
            joined.dropna(subset="istat"),
            unmatched_or_skewed.filter(~is_unmatched).select(key_cols),
        )
        .join(cities, "city_code")
        .withColumn("epoch_s", midnight_epoch("log_date").cast("double"))
        .withColumns({"message_key": ACTIVITIES.doc_id(), "payload": payload})
        .select(
            "message_key", *key_cols, "region", "readings", "total_quantity", "payload"
        )
    )
    return publish(messages, ACTIVITIES, output, kafka_servers).drop("topic")


def publish_access_messages(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Publish every stored facility report, to replay the history to another consumer.

    Returns each message with the fields a consumer would decode from it.
    """
    reports = open_tables(spark, source)["access_docs"].filter(
        F.col("accesses").isNotNull()
    )
    payload = encode_json(
        timestamp=F.col("epoch_s"),
        city_code=F.col("city_code"),
        id=F.col("place_id"),
        typology=F.col("typology"),
        region=F.col("region"),
        accesses=F.col("accesses"),
    )
    messages = (
        repartition_small_scan(reports)
        .select("doc_id", payload)
        .toDF("message_key", "payload")
    )
    published = publish(
        messages, FACILITIES, resolve_output_folder(spark, output), kafka_servers
    )
    return decode_records(published).select(
        "message_key", *reports.columns[1:], "payload"
    )
