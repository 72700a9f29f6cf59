"""Streaming views over the message log and the device uploads.

Each view stores its table and checkpoint in its own folder under ``output`` and resumes from there.
Aggregates are stored by raw region name and normalized on read, so a new alias also applies to
historical data. A total that overflows 64 bits is returned as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.days import truncate_to_hour, midnight_epoch
from pacegrid.functions.numeric import sum_or_zero
from pacegrid.functions.sums import (
    decompose_double,
    sum_decomposed,
    try_cast_bigint,
    wide_sum,
)
from pacegrid.operators.upsert import (
    FIRST_VERSION_COLUMN,
    LAST_VERSION_COLUMN,
    upsert_by_key,
)
from pacegrid.plans.demand import expected_accesses
from pacegrid.plans.devices import unpivot_activity_types
from pacegrid.plans.regions import filter_and_normalize_regions, with_canonical_region
from pacegrid.sources.tables import Source, open_tables
from pacegrid.storage import Location, join_path, materialize, resolve_output_folder
from pacegrid.streaming.messages import (
    ACTIVITIES,
    FACILITIES,
    RECORD_KEY,
    TOPICS,
    Topic,
    decode_records,
    with_message_version,
    valid_messages,
    with_list_summary,
)
from pacegrid.streaming.runner import StreamConfig
from pacegrid.streaming.views import (
    ViewStateSpec,
    append_deduplicated,
    maintain_materialized_view,
)

LOG_TABLE = "topic_records"

_PAYLOAD_SUMMARIES = {
    ACTIVITIES: ("quantities", "total_quantity"),
    FACILITIES: ("accesses",),
}


def _latest_documents_spec(*topics: Topic) -> ViewStateSpec:
    """Build the state spec for documents derived only from messages, reducing lists to count and sum."""
    subject_cols = list(
        dict.fromkeys(name for topic in topics for name in topic.subject)
    )
    header_cols = list(dict.fromkeys(name for topic in topics for name in topic.header))
    payload_cols = [name for topic in topics for name in _PAYLOAD_SUMMARIES[topic]]
    key_cols = [*subject_cols, "epoch_s"]

    def extract_versions(records: DataFrame) -> DataFrame:
        messages = with_message_version(
            with_list_summary(valid_messages(records, *topics))
        )
        return messages.select(
            "day",
            *key_cols,
            *header_cols,
            FIRST_VERSION_COLUMN,
            *payload_cols,
            LAST_VERSION_COLUMN,
        )

    def upsert(versions: DataFrame) -> DataFrame:
        return upsert_by_key(versions, ["day", *key_cols], header_cols, payload_cols)

    return ViewStateSpec(LOG_TABLE, extract_versions, upsert, key_cols, subject_cols)


def message_quarantine(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Validate every log record and quarantine the invalid ones with a rejection reason.

    An invalid record never stops the stream; a failed write does. See ``decode_records`` for the
    validation rules.
    """

    def extract_rejected(records: DataFrame) -> DataFrame:
        rejected = decode_records(records).filter(F.col("reason").isNotNull())
        day = F.col("broker_time").cast("date").alias("day")
        return rejected.select(*RECORD_KEY, "reason", "payload", day)

    folder = join_path(resolve_output_folder(spark, output), "quarantine")
    return append_deduplicated(
        open_tables(spark, source), folder, pace, extract_rejected
    ).drop("day")


def stream_access_totals(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain daily access totals per region and typology. Corrections replace earlier values."""
    tables = open_tables(spark, source)
    group_cols = ["day", "region", "typology"]

    def aggregate_totals(documents: DataFrame) -> DataFrame:
        decomposed = documents.dropna(subset=["region", "typology"]).withColumns(
            decompose_double("accesses")
        )
        aggs = F.count("*").alias("documents"), F.sum("digits").alias("digits")
        return decomposed.groupBy(*group_cols, "scale").agg(*aggs)

    folder = join_path(resolve_output_folder(spark, output), "access_totals")
    state_spec = _latest_documents_spec(FACILITIES)
    view = maintain_materialized_view(
        tables, folder, pace, state_spec, [*group_cols, "scale"], aggregate_totals
    )
    final_aggs = F.sum("documents").alias("documents"), sum_decomposed().alias(
        "total_accesses"
    )
    return (
        filter_and_normalize_regions(view, tables).groupBy(*group_cols).agg(*final_aggs)
    )


def stream_activity_means(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain the daily mean reading per region and type. Corrections replace earlier lists."""
    tables = open_tables(spark, source)
    group_cols = ["day", "region", "activity_type"]

    def aggregate_totals(summaries: DataFrame) -> DataFrame:
        aggs = (F.sum(name).alias(name) for name in ("quantities", "total_quantity"))
        return summaries.groupBy(*group_cols).agg(*aggs)

    folder = join_path(resolve_output_folder(spark, output), "activity_means")
    view = maintain_materialized_view(
        tables,
        folder,
        pace,
        _latest_documents_spec(ACTIVITIES),
        group_cols,
        aggregate_totals,
    )
    reading_count = F.col("quantities")
    total = F.col("total_quantity")
    return aggregate_totals(filter_and_normalize_regions(view, tables)).select(
        *group_cols,
        reading_count.alias("readings"),
        try_cast_bigint(total).alias("total_quantity"),
        (total.cast("double") / reading_count).alias("mean_quantity"),
    )


def stream_city_day_join(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Combine steps and accesses per municipality and day. A side that has not arrived is null."""
    group_cols = ["city_code", "day"]
    is_steps = F.col("activity_type") == "steps"

    def aggregate_steps_and_accesses(documents: DataFrame) -> DataFrame:
        relevant_docs = documents.filter(is_steps | F.col("place_id").isNotNull())
        grouped = relevant_docs.withColumns(decompose_double("accesses")).groupBy(
            *group_cols, "scale"
        )
        place_counts = relevant_docs.groupBy(*group_cols).agg(
            F.count_distinct("place_id").alias("places")
        )
        return grouped.agg(
            F.count_if(is_steps).alias("step_lists"),
            *(
                F.sum(name).alias(name)
                for name in ("quantities", "total_quantity", "digits")
            ),
        ).unionByName(place_counts, allowMissingColumns=True)

    tables = open_tables(spark, source)
    state_spec = _latest_documents_spec(*TOPICS)
    folder = join_path(resolve_output_folder(spark, output), "city_days")
    view = maintain_materialized_view(
        tables,
        folder,
        pace,
        state_spec,
        [*group_cols, "scale"],
        aggregate_steps_and_accesses,
    )
    has_steps = sum_or_zero("step_lists") > 0
    has_accesses = sum_or_zero("places") > 0
    return view.groupBy(*group_cols).agg(
        F.when(has_steps, sum_or_zero("quantities")).alias("step_readings"),
        F.when(has_steps, try_cast_bigint(sum_or_zero("total_quantity"))).alias(
            "total_steps"
        ),
        F.when(has_accesses, F.sum("places")).alias("reporting_places"),
        F.when(has_accesses, sum_decomposed()).alias("total_accesses"),
        (has_steps & has_accesses).alias("complete"),
    )


def stream_enriched_accesses(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Enrich each facility message with its place, registered region and expected accesses.

    Lookups use a snapshot of the register taken at the start of the run. Unmatched fields are null.
    """
    tables = open_tables(spark, source)
    expected = with_canonical_region(expected_accesses(tables), tables)
    place_lookup = materialize(
        tables["places"].join(expected, ["istat", "typology"], "left")
    )
    message_cols = [*RECORD_KEY, "day", "place_id", "accesses"]

    def extract_reports(records: DataFrame) -> DataFrame:
        return valid_messages(records, FACILITIES).select(*message_cols)

    def enrich(messages: DataFrame) -> DataFrame:
        enriched = messages.join(place_lookup, "place_id", "left")
        return enriched.select(
            *message_cols, "place_name", "typology", "region", "expected_accesses"
        )

    folder = join_path(resolve_output_folder(spark, output), "enriched_accesses")
    return append_deduplicated(tables, folder, pace, extract_reports, enrich).drop(
        "topic"
    )


def stream_topic_traffic(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Count deliveries, distinct, rejected and late records, and bytes per topic and arrival hour.

    A message is late if it reached the broker on a day after its event date.
    """

    def extract_metrics(records: DataFrame) -> DataFrame:
        arrival_date = F.col("broker_time").cast("date")
        return decode_records(records).select(
            *RECORD_KEY,
            arrival_date.alias("day"),
            truncate_to_hour(F.col("broker_time")).alias("hour_start"),
            F.col("reason").isNotNull().alias("rejected"),
            (F.col("epoch_s") < midnight_epoch(arrival_date)).alias("late"),
            F.octet_length("payload").alias("bytes"),
            F.lit(1).cast("bigint").alias("deliveries"),
        )

    def count_deliveries(deliveries: DataFrame) -> DataFrame:
        grouped = deliveries.groupBy(*deliveries.drop("deliveries").columns)
        return grouped.agg(F.sum("deliveries").alias("deliveries"))

    def aggregate_hourly(records: DataFrame) -> DataFrame:
        return records.groupBy(*group_cols).agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("records"),
            F.count_if("rejected").alias("rejected"),
            F.count_if("late").alias("late"),
            sum_or_zero("bytes").alias("payload_bytes"),
        )

    tables = open_tables(spark, source)
    group_cols = ["topic", "day", "hour_start"]
    key_cols = ["offset_no", "partition_no", "topic"]
    state_spec = ViewStateSpec(
        LOG_TABLE, extract_metrics, count_deliveries, key=key_cols, subject=key_cols
    )
    folder = join_path(resolve_output_folder(spark, output), "traffic")
    return maintain_materialized_view(
        tables, folder, pace, state_spec, group_cols, aggregate_hourly
    ).drop("day")


def stream_device_totals(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain daily totals per municipality, counting only each device's latest upload.

    A later upload supersedes the earlier one, even if the municipality differs. Ties are broken by
    highest quantity, then highest city code.
    """
    key_cols = ["device", "activity_type"]
    group_cols = ["city_code", "day", "activity_type"]

    def extract_uploads(logs: DataFrame) -> DataFrame:
        valid_logs = logs.dropna(subset=["city_code", "log_date"]).withColumnRenamed(
            "log_date", "day"
        )
        return unpivot_activity_types(
            valid_logs, ["day", "device", "received_at", "city_code"]
        )

    def get_latest_uploads(uploads: DataFrame) -> DataFrame:
        latest = F.max(F.struct("received_at", "quantity", "city_code")).alias("last")
        return (
            uploads.groupBy("day", *key_cols)
            .agg(latest)
            .select("day", *key_cols, "last.*")
        )

    def aggregate_totals(latest_uploads: DataFrame) -> DataFrame:
        aggs = F.count("*").alias("devices"), wide_sum("quantity").alias(
            "total_quantity"
        )
        return latest_uploads.groupBy(*group_cols).agg(*aggs)

    state_spec = ViewStateSpec(
        "device_logs",
        extract_uploads,
        get_latest_uploads,
        key=key_cols,
        subject=key_cols,
    )
    folder = join_path(resolve_output_folder(spark, output), "device_totals")
    view = maintain_materialized_view(
        open_tables(spark, source),
        folder,
        pace,
        state_spec,
        group_cols,
        aggregate_totals,
    )
    bigint_totals = view.withColumn(
        "total_quantity", try_cast_bigint(F.col("total_quantity"))
    )
    return bigint_totals.withColumnRenamed("day", "log_date")
