"""Normalize region names across sources and rank regions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacegrid.functions.numeric import denoise
from pacegrid.sources.tables import Tables


def with_canonical_region(df: DataFrame, tables: Tables) -> DataFrame:
    """Map ``region`` to its canonical name using ``region_aliases``, preserving nulls."""
    return tables.region_aliases().canonical(df, "region")


def filter_and_normalize_regions(df: DataFrame, tables: Tables) -> DataFrame:
    """Drop rows with a null ``region`` and map the rest to canonical region names."""
    return with_canonical_region(df.filter(F.col("region").isNotNull()), tables)


def join_city_region(df: DataFrame, tables: Tables) -> DataFrame:
    """Look up ``region`` in the register by ``city_code``, dropping rows with no region."""
    cities = tables["municipalities"].select(
        F.col("istat").alias("city_code"), "region"
    )
    return df.join(filter_and_normalize_regions(cities, tables), "city_code")


def region_rank(value_column: str, partition_by: Sequence[str] = ()) -> Column:
    """Rank regions by ``value_column`` in descending order, breaking ties by name.

    Expects one row per region in each window partition.
    """
    order_by = denoise(F.col(value_column)).desc(), "region"
    return F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
