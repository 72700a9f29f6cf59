"""Reshaping, filtering and join helpers.

These joins use no broadcast hints. Spark broadcasts a side whose measured size is below its
threshold, and otherwise shuffles both sides and splits skewed partitions.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pacegrid.functions.days import DayRange, list_days, midnight_epoch
from pacegrid.functions.text import contains_any

# A StructType or a DDL string.
Schema = StructType | str


def _to_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame with size statistics from a few local rows, such as model coefficients."""
    struct_type = _to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def require_columns(
    available: Sequence[str], required: Iterable[str], source_name: str
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    if missing := [name for name in required if name not in available]:
        raise ValueError(f"{source_name} lacks the columns: {', '.join(missing)}")


def conform_schema(
    df: DataFrame, schema: str, source_name: str = "The input"
) -> DataFrame:
    """Select the columns of a DDL schema by name and cast them to their declared types."""
    struct_type = _to_struct_type(schema)
    require_columns(df.columns, struct_type.names, source_name)
    return df.select(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in struct_type)
    )


def select_and_rename(
    df: DataFrame, columns: Sequence[str] = (), rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` and apply ``rename`` in one projection, so names can be swapped."""
    renamed = (F.col(f"`{old}`").alias(new) for old, new in (rename or {}).items())
    return df.select(*columns, *renamed)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Apply after any exact arithmetic."""
    decimal_cols = [
        name for name, data_type in df.dtypes if data_type.startswith("decimal")
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a regular column's expression into each filter, but does not inline
    the output of a generator.
    """
    row = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(row)))


def filter_by_keywords(
    df: DataFrame, column: str, keywords: Iterable[str]
) -> DataFrame:
    """Keep rows whose ``column`` contains any of ``keywords``, ignoring case."""
    return df.where(contains_any(column, keywords))


def exclude_by_keywords(
    df: DataFrame, column: str, keywords: Iterable[str]
) -> DataFrame:
    """Keep rows whose ``column`` contains none of ``keywords``, ignoring case."""
    return df.where(~contains_any(column, keywords))


def update_by_key(
    target: DataFrame, updates: DataFrame, key: str, flag: str | None = None
) -> DataFrame:
    """Update the rows of ``target`` that match ``updates`` on ``key``, without inserting any.

    ``updates`` must be unique on ``key``. Its nulls overwrite existing values, and columns missing
    from ``target`` are added. ``flag`` names an optional boolean column that marks matched rows.
    """
    update_cols = [name for name in updates.columns if name != key]
    joined = target.join(
        updates.select(key, F.struct(*update_cols).alias("_update")), key, "left"
    )
    matched = F.col("_update").isNotNull()
    columns = {name: F.col(name) for name in target.columns}
    for name in update_cols:
        columns[name] = F.when(matched, F.col("_update")[name]).otherwise(
            columns.get(name)
        )
    if flag:
        columns[flag] = matched
    return joined.select(*(value.alias(name) for name, value in columns.items()))


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def outer_join_all(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames on ``keys``. Each must have one row per key.

    Implemented as a union and an aggregation, so it needs only one shuffle.
    """
    unioned = _union_by_name(dfs)
    aggs = (F.max(name).alias(name) for name in unioned.columns if name not in keys)
    return unioned.groupBy(*keys).agg(*aggs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    aliases = {key: f"_group_{key}" for key in keys}
    conditions = (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union by column name, keeping duplicates and recording each row's source in ``tag_col``."""
    return _union_by_name(
        df.withColumn(tag_col, F.lit(name)) for name, df in dfs.items()
    )


def expand_date_spine(df: DataFrame, day_range: DayRange) -> DataFrame:
    """Repeat each row for every ``day`` in the range, with the day's midnight as ``epoch_s``."""
    days = list_days(day_range)
    expanded = df.withColumn(
        "day", F.explode(F.sequence(F.lit(days[0]), F.lit(days[-1])))
    )
    return expanded.withColumn("epoch_s", midnight_epoch("day"))
