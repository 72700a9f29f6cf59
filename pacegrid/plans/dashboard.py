"""Dashboard metrics per region and day: mean readings, other indicators and the index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.days import DayRange, list_days
from pacegrid.operators.relational import outer_join_all, conform_schema
from pacegrid.plans.activity import feed_totals, score_totals
from pacegrid.plans.daily import daily_interest, filter_tables_by_days, with_daily_index
from pacegrid.plans.density import regional_density
from pacegrid.sources.day_table import DayPartitionedTable
from pacegrid.sources.tables import Source, open_tables
from pacegrid.storage import (
    Location,
    join_path,
    materialize,
    resolve_output_folder,
    release,
)

DASHBOARD_SCHEMA = """
    day date, region string, mean_steps double, mean_squats double, mean_pushups double,
    facilities bigint, ratio double, total_accesses double, interest bigint, index_value double"""

_KEY_COLUMNS = ("day", "region")
_METRIC_COLUMNS = ("mean_steps", "mean_squats", "mean_pushups", "total_accesses")


def _dashboard_table(spark: SparkSession, output: Location) -> DayPartitionedTable:
    return DayPartitionedTable(spark, join_path(output, "dashboard"), DASHBOARD_SCHEMA)


def read_dashboard(
    spark: SparkSession,
    output: Location,
    between: DayRange | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Read the dashboard table, optionally pruning partitions by day and filtering by region."""
    df = _dashboard_table(spark, output).read(list_days(between) if between else None)
    return df if regions is None else df.filter(F.col("region").isin(list(regions)))


def regional_dashboard(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    between: DayRange | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Store and return daily mean readings, facilities, accesses, interest and index per region.

    There is one row per day and region with a reading, an access count or search interest; missing
    metrics are null. If ``between`` is set, only that date range is read, overwritten and returned.
    ``regions`` filters the returned rows but not the stored ones, because the index is scaled
    across all regions.
    """
    days = list_days(between) if between else None
    output = resolve_output_folder(spark, output)
    tables = filter_tables_by_days(open_tables(spark, source), days)
    totals = materialize(feed_totals(tables, ["day"]).dropna(subset="region"))
    density = materialize(regional_density(tables))
    index = with_daily_index(score_totals(totals, ["day"]), tables, density)
    metric_dfs = [
        totals.select(*_KEY_COLUMNS, *_METRIC_COLUMNS).dropna(
            "all", subset=_METRIC_COLUMNS
        ),
        daily_interest(tables).select(*_KEY_COLUMNS, "interest"),
        index.select(*_KEY_COLUMNS, "index_value"),
    ]
    dashboard = outer_join_all(metric_dfs, _KEY_COLUMNS).join(density, "region", "left")
    _dashboard_table(spark, output).write(
        conform_schema(dashboard, DASHBOARD_SCHEMA), days
    )
    release(totals, density)
    return read_dashboard(spark, output, between, regions)
