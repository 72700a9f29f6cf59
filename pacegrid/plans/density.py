"""Sport facility density per capita."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.numeric import rate_per, round_half_even, sum_or_zero
from pacegrid.operators.scaling import min_max_scaler, scale_columns
from pacegrid.plans.regions import filter_and_normalize_regions, with_canonical_region
from pacegrid.sources.tables import Source, Tables, open_tables


def with_facility_count(municipalities: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``facilities``, the number of places in each municipality."""
    counts = places.groupBy("istat").agg(F.count("*").alias("facilities"))
    return municipalities.join(counts, "istat", "left").fillna({"facilities": 0})


def regional_density(tables: Tables) -> DataFrame:
    """Compute both facility density variants for each region with at least one place.

    The ``joined_`` columns count a municipality's population once per place; the others only once.
    """
    facilities = F.col("facilities")
    rate = rate_per(facilities, F.col("population"))
    density = (
        with_facility_count(
            filter_and_normalize_regions(tables["municipalities"], tables),
            tables["places"],
        )
        .groupBy("region")
        .agg(
            sum_or_zero("population").alias("population"),
            sum_or_zero(F.col("population") * facilities).alias("joined_population"),
            F.sum(facilities).alias("facilities"),
        )
        .filter(facilities > 0)
        .withColumns(
            {
                "ratio": round_half_even(rate, 2),
                "whole_ratio": round_half_even(rate).cast("bigint"),
                "joined_ratio": round_half_even(
                    rate_per(facilities, F.col("joined_population")), 2
                ),
            }
        )
    )
    scores = {
        "norm_ratio": ("ratio", min_max_scaler()),
        "joined_norm_ratio": ("joined_ratio", min_max_scaler()),
    }
    return scale_columns(density, scores, small_groups=True)


def facility_density(spark: SparkSession, source: Source) -> DataFrame:
    """Return sport facilities per 100,000 residents by region, raw and min-max scaled to [0, 1].

    The denominator includes residents of municipalities with no facilities.
    """
    return regional_density(open_tables(spark, source)).select(
        "region", "population", "facilities", "ratio", "whole_ratio", "norm_ratio"
    )


def facility_density_joined(spark: SparkSession, source: Source) -> DataFrame:
    """Return facility density with population summed over places instead of municipalities.

    This reproduces the fan-out of a naive join between the two tables. It heavily penalizes large
    cities and is provided for comparison with figures computed that way.
    """
    return regional_density(open_tables(spark, source)).select(
        "region",
        F.col("joined_population").alias("population"),
        "facilities",
        F.col("joined_ratio").alias("ratio"),
        F.col("joined_norm_ratio").alias("norm_ratio"),
    )


def places_with_region(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich places with municipality, province, region and population; drop unmatched places."""
    tables = open_tables(spark, source)
    places = tables["places"]
    return places.join(
        with_canonical_region(tables["municipalities"], tables), "istat"
    ).select(*places.columns, "municipality", "province", "region", "population")
