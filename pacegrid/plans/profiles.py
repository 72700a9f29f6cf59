"""Regional profiles of expected daily activity, derived from self-reported survey data."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.operators.relational import (
    cast_decimals_to_double,
    update_by_key,
    exclude_by_keywords,
)
from pacegrid.plans.activity import explode_quantities
from pacegrid.plans.cohorts import (
    STRENGTH_FRACTION,
    estimate_active_population,
    steps_cohort,
    strength_cohort,
)
from pacegrid.plans.regions import filter_and_normalize_regions, with_canonical_region
from pacegrid.plans.survey import YEARS, report_unknown_answers, two_year_baseline
from pacegrid.schemas import ACTIVITY_TYPES
from pacegrid.sources.tables import Source, Tables, open_tables
from pacegrid.storage import (
    Location,
    join_path,
    materialize,
    resolve_output_folder,
    overwrite_table,
)

# Substrings that identify a territory as a province, municipality category or macro-area.
NON_REGION_KEYWORDS = (
    "trento",
    "bolzano",
    "0",
    "area",
    "mezzogiorno",
    "nord",
    "sud",
    "isole",
    "centro",
    "italia",
)

# Population shares and average repetition ranges, by sex.
POPULATION_SHARES = {"men": Decimal("0.487"), "women": Decimal("0.513")}
AVERAGE_PUSHUPS = {"men": (28, 32), "women": (8, 14)}
AVERAGE_SQUATS = {"men": (40, 42), "women": (33, 38)}

# National baselines for daily steps and weekly gym or pool visits.
AVERAGE_STEPS = 5296
WEEKLY_VISITS = 3


def weighted_baseline(ranges: dict[str, tuple[int, int]]) -> int:
    """Return the population-weighted mean of the range midpoints, rounded up."""
    return math.ceil(
        sum(POPULATION_SHARES[sex] * sum(bounds) / 2 for sex, bounds in ranges.items())
    )


def _scale_by_baseline(column: str, baseline: int) -> Column:
    """Scale ``column`` so that a score of 0.5 maps to the national ``baseline``."""
    return F.col(column) * (2 * baseline)


def _device_expectations() -> dict[str, Column]:
    def build_expected_columns(
        activity_type: str, baseline: int, min_stddev: int
    ) -> dict[str, Column]:
        mean = F.bround(_scale_by_baseline("activity_score", baseline)).cast("bigint")
        stddev = F.bround(_scale_by_baseline("activity_stdev", baseline)).cast("bigint")
        return {
            f"daily_{activity_type}": mean,
            f"{activity_type}_stdev": stddev + min_stddev,
        }

    return (
        build_expected_columns("steps", AVERAGE_STEPS, 0)
        | build_expected_columns("pushups", weighted_baseline(AVERAGE_PUSHUPS), 1)
        | build_expected_columns("squats", weighted_baseline(AVERAGE_SQUATS), 1)
    )


def _visit_expectations(profiles: DataFrame) -> DataFrame:
    daily_visits = F.bround(_scale_by_baseline("activity_score", WEEKLY_VISITS) / 7, 2)
    base_stddev = F.bround(_scale_by_baseline("activity_stdev", WEEKLY_VISITS) / 7, 4)
    # Add one visit per week, the minimum assumed variation in habits.
    stddev = F.bround(base_stddev + F.lit(Decimal(1)) / 7, 2)
    columns = {
        "daily_gym": daily_visits,
        "gym_std": stddev,
        "daily_swim": daily_visits,
        "swim_std": stddev,
    }
    return profiles.select(
        "region", *(expr.alias(name) for name, expr in columns.items())
    )


def regional_profiles(tables: Tables) -> DataFrame:
    """Return each region's activity score and expected steps, push-ups and squats.

    The score and its standard deviation are decimals. If several territories normalize to the
    same region, the one whose name sorts first is used.
    """
    regions = exclude_by_keywords(
        two_year_baseline(tables["survey_rows"]), "territory", NON_REGION_KEYWORDS
    )
    baseline = F.struct(
        F.col("score").alias("activity_score"),
        F.col("sd").cast("decimal(20,3)").alias("activity_stdev"),
    )
    return (
        with_canonical_region(regions.withColumn("region", F.col("territory")), tables)
        .groupBy("region")
        .agg(F.min_by(baseline, "territory").alias("baseline"))
        .select("region", "baseline.*")
        .withColumns(_device_expectations())
    )


def activity_profiles_load(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Write each region's expected daily steps, push-ups, squats, gym visits and pool visits.

    Device profiles are materialized and updated with expected visits by region before the write,
    so ``activity_profiles`` is never partially populated. Unknown survey answers are reported.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    report_unknown_answers(tables["survey_rows"], YEARS, output)
    profiles = materialize(regional_profiles(tables))
    enriched = update_by_key(profiles, _visit_expectations(profiles), "region")
    return overwrite_table(
        cast_decimals_to_double(enriched), join_path(output, "activity_profiles")
    )


def municipality_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Join municipalities to their regional profile, dropping those without one."""
    tables = open_tables(spark, source)
    profiles = cast_decimals_to_double(regional_profiles(tables)).drop("activity_stdev")
    matched = filter_and_normalize_regions(tables["municipalities"], tables).join(
        profiles, "region"
    )
    return matched.select("istat", "region", "population", *profiles.columns[1:])


def cohort_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate municipal cohort sizes two ways: by local participation rate and regional score."""
    tables = open_tables(spark, source)
    score_estimate = F.col("population") * F.col("activity_score").cast("decimal(12,4)")
    return (
        with_canonical_region(tables["municipalities"], tables)
        .join(regional_profiles(tables), "region", "left")
        .select(
            "istat",
            estimate_active_population().cast("double").alias("active"),
            steps_cohort().alias("steps_cohort"),
            strength_cohort().alias("strength_cohort"),
            F.floor(score_estimate).cast("bigint").alias("score_steps_cohort"),
            F.floor(score_estimate * STRENGTH_FRACTION)
            .cast("bigint")
            .alias("score_strength_cohort"),
        )
    )


def survey_versus_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Compare measured and expected readings by region and activity type to detect over-reporting.

    ``share_in_band`` is the fraction of readings within two expected standard deviations of the
    expected mean.
    """
    tables = open_tables(spark, source)
    expected_structs = (
        F.struct(
            F.lit(name).alias("activity_type"),
            F.col(f"daily_{name}").alias("expected_mean"),
            F.col(f"{name}_stdev").alias("expected_sd"),
        )
        for name in ACTIVITY_TYPES
    )
    expected = materialize(
        regional_profiles(tables).select("region", F.inline(F.array(*expected_structs)))
    )
    keys = ["region", "activity_type"]
    documents = filter_and_normalize_regions(tables["activity_docs"], tables).join(
        expected, keys
    )
    mean = F.col("expected_mean")
    margin = 2 * F.col("expected_sd")
    in_band = F.col("quantity").between(mean - margin, mean + margin)
    return (
        explode_quantities(documents, *expected.columns)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("readings"),
            F.avg("quantity").alias("mean_quantity"),
            F.max(mean).alias("expected_mean"),
            F.max("expected_sd").alias("expected_sd"),
            F.try_divide(F.avg("quantity"), F.max(mean)).alias("measured_ratio"),
            F.avg(in_band.cast("int")).alias("share_in_band"),
        )
    )
