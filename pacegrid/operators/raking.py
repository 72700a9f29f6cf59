"""Weighting a panel to known totals, by iterative proportional fitting."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacegrid.operators.relational import create_local_df
from pacegrid.storage import materialize, release

# A cross table up to this size is fitted in memory, and a larger one by joins.
MAX_CELLS_IN_MEMORY = 10_000


def _fit_in_memory(cells: pd.DataFrame, steps: Sequence[str]) -> pd.DataFrame:
    for margin in steps:
        sums = cells.groupby(margin)[["wanted", "fitted"]].transform("sum")
        cells = cells.assign(fitted=cells.fitted * sums.wanted / sums.fitted)
    return cells


def _fit_by_joins(cells: DataFrame, steps: Sequence[str]) -> DataFrame:
    finished = []
    for margin in steps:
        cells = materialize(cells)
        release(*finished)
        finished = [cells]
        factors = cells.groupBy(margin).agg(
            (F.sum("wanted") / F.sum("fitted")).alias("factor")
        )
        scaled = cells.join(factors, margin).withColumn(
            "fitted", F.col("fitted") * F.col("factor")
        )
        cells = scaled.drop("factor")
    return cells


def rake(
    frame: DataFrame,
    margins: Sequence[str],
    observed: str,
    target: str,
    iterations: int,
    cells_in_memory: int = MAX_CELLS_IN_MEMORY,
) -> DataFrame:
    """Add a ``weight`` that makes ``observed`` stand for ``target`` along each of ``margins``.

    Weights start at 1. Each iteration takes the margins in turn, and rescales every category so
    that its ``observed * weight`` adds up to its ``target``. Rows in the same categories always
    share a weight, so the fit runs on their cross table. ``frame`` is read more than once.
    """
    steps = list(margins) * iterations
    size = F.sum(observed).cast("double")
    cells = frame.groupBy(*margins).agg(
        size.alias("size"), size.alias("fitted"), F.sum(target).alias("wanted")
    )
    first = cells.limit(cells_in_memory + 1).toPandas()
    if len(first) <= cells_in_memory:
        rows = _fit_in_memory(first, steps).itertuples(index=False)
        fitted = create_local_df(frame.sparkSession, rows, cells.schema)
    else:
        fitted = _fit_by_joins(cells, steps)
    weights = fitted.select(*margins, (F.col("fitted") / F.col("size")).alias("weight"))
    return frame.join(weights, list(margins))
