"""Batch jobs that report the effects of corrections in the message log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacegrid.functions.days import utc_day
from pacegrid.functions.readings import quantity_count
from pacegrid.functions.sums import decompose_double, sum_decomposed, try_cast_bigint
from pacegrid.operators.ordering import with_version_history
from pacegrid.operators.relational import null_safe_join, union_tagged
from pacegrid.operators.upsert import upsert_by_key
from pacegrid.parallel import repartition_small_scan
from pacegrid.plans.activity import FEEDS, score_totals
from pacegrid.plans.daily import with_daily_index
from pacegrid.plans.regions import filter_and_normalize_regions
from pacegrid.sources.journaled_table import JournaledTable
from pacegrid.sources.tables import Source, Tables, open_tables
from pacegrid.storage import (
    Location,
    join_path,
    materialize,
    resolve_output_folder,
    release,
)
from pacegrid.streaming.messages import (
    ACTIVITIES,
    FACILITIES,
    MESSAGE_ORDER,
    TOPICS,
    initial_version,
    document_total,
    with_message_version,
    matches_topic,
    valid_messages,
    with_list_summary,
)

# Composite document key for both topics. The column specific to the other topic is null.
DOCUMENT_KEY = ("topic", "city_code", "activity_type", "place_id", "epoch_s")

_TOTAL_KEY = ("city_code", "day", "feed")


def _to_versions(documents: DataFrame) -> DataFrame:
    """Project documents or messages to version rows, dropping the readings arrays.

    ``measured`` flags rows with at least one non-null measurement.
    """
    return documents.select(
        *DOCUMENT_KEY,
        "version",
        "doc_id",
        "region",
        "typology",
        utc_day().alias("day"),
        F.when(matches_topic(FACILITIES), "accesses")
        .when(F.col("activity_type").isin(*FEEDS[1:]), F.col("activity_type"))
        .alias("feed"),
        document_total().alias("amount"),
        (F.col("accesses").isNotNull() | (quantity_count() > 0)).alias("measured"),
    )


def _stored_versions(tables: Tables) -> DataFrame:
    stored = union_tagged(
        {topic.name: tables[topic.table] for topic in TOPICS}, "topic"
    )
    return _to_versions(stored.withColumn("version", initial_version()))


def _message_versions(tables: Tables) -> DataFrame:
    messages = valid_messages(repartition_small_scan(tables["topic_records"]), *TOPICS)
    metadata_cols = {
        "version": F.struct(*MESSAGE_ORDER),
        "doc_id": F.lit(None).cast("string"),
    }
    return _to_versions(messages.withColumns(metadata_cols))


def _union_matching_stored(
    messages: DataFrame, tables: Tables, join_keys: Sequence[str]
) -> DataFrame:
    """Union the messages with the stored documents that match them on ``join_keys``."""
    affected_keys = messages.select(*join_keys).distinct()
    return null_safe_join(
        _stored_versions(tables), affected_keys, join_keys, "left_semi"
    ).unionByName(messages)


def city_time_upsert(
    spark: SparkSession, source: Source, key: Sequence[str] = ("city_code", "epoch_s")
) -> DataFrame:
    """Upsert activity messages by ``key`` and flag key collisions between activity types.

    When keyed by city and time only, a day's three messages collide: the document gets the first
    message's type and the last message's readings. These documents are flagged ``mislabelled``.
    """
    records = repartition_small_scan(open_tables(spark, source)["topic_records"])
    messages = with_list_summary(valid_messages(records, ACTIVITIES)).distinct()
    versions = with_message_version(messages).withColumn(
        "payload_type", F.col("activity_type")
    )
    header_cols = [name for name in ("activity_type", "region") if name not in key]
    payload_cols = ["payload_type", "list_length", "total_quantity"]
    is_mislabelled = F.col("payload_type") != F.col("activity_type")
    return (
        upsert_by_key(
            versions, key, header_cols, payload_cols, F.count("*").alias("messages")
        )
        .select(
            *key,
            *header_cols,
            *payload_cols,
            "messages",
            is_mislabelled.alias("mislabelled"),
        )
        .withColumnRenamed("list_length", "readings")
        .withColumn("total_quantity", try_cast_bigint(F.col("total_quantity")))
    )


def correction_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return an audit trail of messages that updated a document, with the old and new totals.

    ``header_ignored`` flags messages whose region or typology differed from the document's. Those
    header changes were not applied.
    """
    tables = open_tables(spark, source)
    header = F.struct("region", "typology").alias("header")
    content = F.struct("doc_id", header, "amount").alias("content")
    messages = materialize(_message_versions(tables).distinct())
    versions = _union_matching_stored(messages, tables, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, "version", content
    )
    new_id = F.when(matches_topic(FACILITIES), FACILITIES.doc_id()).otherwise(
        ACTIVITIES.doc_id()
    )
    return (
        with_version_history(versions, DOCUMENT_KEY, "version", "content")
        .filter(F.col("version_no") > 1)
        .select(
            "topic",
            "version.partition_no",
            "version.offset_no",
            F.coalesce("first.doc_id", new_id).alias("doc_id"),
            F.col("version_no").cast("int"),
            F.col("previous.amount").alias("old_total"),
            F.col("content.amount").alias("new_total"),
            (F.col("content.header") != F.col("first.header")).alias("header_ignored"),
        )
    )


def _daily_totals(documents: DataFrame) -> DataFrame:
    """Sum amounts per city, day and feed. Exact summation makes the totals order-independent."""
    terms = documents.filter(F.col("feed").isNotNull()).withColumns(
        decompose_double("amount")
    )
    sums_by_scale = terms.groupBy(*_TOTAL_KEY, "scale").agg(
        F.sum("digits").alias("digits")
    )
    return sums_by_scale.groupBy(*_TOTAL_KEY).agg(sum_decomposed().alias("total"))


def daily_totals_table(spark: SparkSession, output: str) -> JournaledTable:
    """Return the table of totals per city, day and feed, with the ``refresh`` that set each."""
    schema = "city_code bigint, day date, feed string, total double, refresh int"

    def get_latest_totals(df: DataFrame) -> DataFrame:
        aggs = F.max_by("total", "refresh").alias("total"), F.max("refresh").alias(
            "refresh"
        )
        return df.groupBy(*_TOTAL_KEY).agg(*aggs)

    path = join_path(output, "daily_totals")
    return JournaledTable(
        spark, path, StructType.fromDDL(schema), _TOTAL_KEY, get_latest_totals
    )


def daily_totals_refresh(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Incrementally refresh ``daily_totals`` from the messages and return the changed rows.

    The table holds one total per city, day and feed, and is initialized from the stored documents
    if it does not exist. Only groups with a message are recomputed, and only changed totals are
    written, so the refresh is idempotent.
    """
    tables = open_tables(spark, source)
    table = daily_totals_table(spark, resolve_output_folder(spark, output))
    table.start(
        _daily_totals(_stored_versions(tables)).withColumn("refresh", F.lit(-1))
    )

    messages = materialize(_message_versions(tables))
    versions = _union_matching_stored(messages, tables, _TOTAL_KEY).groupBy(
        *DOCUMENT_KEY, "day", "feed"
    )
    new_totals = _daily_totals(
        versions.agg(F.max_by("amount", "version").alias("amount"))
    )
    old_totals = table.matching(messages, _TOTAL_KEY, "city_code")
    old_totals = old_totals.select(*_TOTAL_KEY, F.col("total").alias("old_total"))
    joined = null_safe_join(new_totals, old_totals, _TOTAL_KEY, "left")
    changes = materialize(joined.filter(~F.col("total").eqNullSafe(F.col("old_total"))))
    release(messages)

    batch_id = table.next_batch()
    table.apply(changes.withColumn("refresh", F.lit(batch_id)), batch_id)
    kind = (
        F.when(F.col("old_total").isNull(), "insert")
        .otherwise("update")
        .alias("change_kind")
    )
    return changes.select(
        *_TOTAL_KEY, kind, "old_total", F.col("total").alias("new_total")
    )


def _effective_totals(versions: DataFrame) -> DataFrame:
    """Aggregate feed totals by day, region and validity interval [``since``, ``until``).

    A null bound is open-ended. Each document is first deduplicated to one version per date.
    """
    grouped_by_date = versions.filter(F.col("feed").isNotNull()).groupBy(
        *DOCUMENT_KEY,
        "day",
        "feed",
        F.col("version.broker_time").cast("date").alias("since"),
    )
    measured_amount = F.when(F.col("measured"), F.col("amount"))
    history_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("since")
    totals = (
        F.sum(F.when(F.col("feed") == x, F.col("amount"))).alias(f"total_{x}")
        for x in FEEDS
    )
    return (
        grouped_by_date.agg(
            F.min_by("region", "version").alias("region"),
            F.max_by(measured_amount, "version").alias("amount"),
        )
        .withColumn("region", F.first("region").over(history_window))
        .withColumn("until", F.lead("since").over(history_window))
        .groupBy("day", "region", "since", "until")
        .agg(*totals)
    )


def index_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct the nightly revisions of the daily index from the log in a single pass.

    For each ``run_date`` and each day affected by messages logged on it, return every region's
    index as of the previous date and as of ``run_date``, or null if it had none. Snapshots are not
    replayed: each document version is aggregated once, under its validity interval.
    """
    tables = open_tables(spark, source)
    messages = materialize(_message_versions(tables))
    effective_totals = filter_and_normalize_regions(
        _effective_totals(_union_matching_stored(messages, tables, ["day"])), tables
    )
    run_date = F.col("run_date")
    as_of_date = F.col("edition")
    snapshot_dates = (
        messages.select(
            F.col("version.broker_time").cast("date").alias("run_date"), "day"
        )
        .distinct()
        .withColumn("edition", F.explode(F.array(F.date_sub(run_date, 1), run_date)))
    )
    totals = (
        effective_totals.join(snapshot_dates, "day")
        .filter(F.col("since").isNull() | (F.col("since") <= as_of_date))
        .filter(F.col("until").isNull() | (as_of_date < F.col("until")))
        .groupBy("run_date", "edition", "day", "region")
        .agg(*(F.sum(f"total_{feed}").alias(f"total_{feed}") for feed in FEEDS))
    )
    index = with_daily_index(
        score_totals(totals, ["run_date", "edition", "day"]), tables
    )
    return index.groupBy("run_date", "day", "region").agg(
        F.max(F.when(as_of_date < run_date, F.col("index_value"))).alias("old_value"),
        F.max(F.when(as_of_date == run_date, F.col("index_value"))).alias("new_value"),
    )
