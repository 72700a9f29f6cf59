"""Load a job's input tables."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pacegrid.operators.aliases import AliasResolver
from pacegrid.operators.relational import conform_schema, require_columns
from pacegrid.schemas import TABLE_SCHEMAS
from pacegrid.storage import Location, join_path, exists, parquet_columns, is_same_path


def table_path(folder: Location, name: str) -> str:
    """Return the path of the input table ``name`` under ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema. Raise on missing columns instead of reading nulls."""
    df = spark.read.schema(schema).parquet(path)
    require_columns(parquet_columns(df), df.columns, path)
    return df


class Tables:
    """Input tables by name, read from ``<folder>/<name>.parquet`` unless overridden.

    An override is a path or a DataFrame from any source, such as a database, a document store or
    a live topic. DataFrames are validated against the declared schema. Files are opened lazily.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location | None = None,
        **overrides: DataFrame | Location,
    ):
        self.spark = spark
        self._folder = folder
        self._given = {
            name: (
                conform_schema(table, TABLE_SCHEMAS[name], name)
                if isinstance(table, DataFrame)
                else os.fspath(table)
            )
            for name, table in overrides.items()
        }
        self._opened: dict[str, DataFrame] = {}
        self._aliases: AliasResolver | None = None

    def path(self, name: str) -> str | None:
        """Return the table's path, or None if it was provided as a DataFrame."""
        if name in self._given:
            return self._given[name] if isinstance(self._given[name], str) else None
        if self._folder is None:
            raise KeyError(f"The table {name} was not given")
        return table_path(self._folder, name)

    def __contains__(self, name: str) -> bool:
        if name in self._given:
            return True
        return self._folder is not None and exists(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        path = self.path(name)
        if path is None:
            return self._given[name]
        if path not in self._opened:
            self._opened[path] = read_table(self.spark, path, TABLE_SCHEMAS[name])
        return self._opened[path]

    def apart_from_inputs(self, output: str) -> str:
        """Return ``output``, or raise if it is the input folder, to avoid overwriting inputs."""
        if self._folder is not None and is_same_path(self.spark, self._folder, output):
            raise ValueError(
                f"{output} holds the input tables; choose another output folder"
            )
        return output

    def region_aliases(self) -> AliasResolver:
        """Return the region alias resolver, cached on first use."""
        if self._aliases is None:
            self._aliases = AliasResolver(self["region_aliases"])
        return self._aliases

    def replace(self, **overrides: DataFrame | Location) -> Tables:
        """Return a copy with the given tables overridden."""
        tables = Tables(self.spark, self._folder, **overrides)
        tables._given = self._given | tables._given
        tables._opened = self._opened
        tables._aliases = None if "region_aliases" in overrides else self._aliases
        return tables


Source = Location | Mapping[str, DataFrame] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Convert any supported job ``source`` to a ``Tables`` instance."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        return Tables(spark, **source)
    return Tables(spark, source)
