"""CSV and JSON file I/O, and data quality reports written by jobs."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pacegrid.operators.relational import (
    conform_schema,
    require_columns,
    select_and_rename,
)
from pacegrid.storage import join_path, replace_folder, overwrite_table

log = logging.getLogger("pacegrid")

_MAX_LOGGED_FINDINGS = 10

# RFC 4180 quoting, with leading and trailing whitespace preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header row, overwriting any previous output."""
    replace_folder(df.sparkSession, path, df.write.options(**_CSV_OPTIONS).csv)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    header_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with a header row into ``schema``, matching columns by name.

    ``header_mapping`` maps CSV headers to schema column names. Missing columns are an error, as is
    inconsistent column order across files under one path. Unquoted empty fields are read as null
    and quoted empty fields as empty strings.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, multiLine=True, enforceSchema=False, nullValue="\0"
    )
    if header_mapping:
        require_columns(raw_df.columns, header_mapping, path)
        raw_df = select_and_rename(raw_df, rename=header_mapping)
    return conform_schema(raw_df, schema, path)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read multiline JSON files that each contain one object or one array of objects."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def report_findings(findings_df: DataFrame, output: str, name: str) -> DataFrame:
    """Write all findings to the table ``reports/<name>`` and log a sample as a warning."""
    path = join_path(output, "reports", name)
    report_df = overwrite_table(findings_df, path)
    if sample_rows := report_df.take(_MAX_LOGGED_FINDINGS):
        examples = [row.asDict() for row in sample_rows]
        log.warning("%s, all listed in %s: %s", name.replace("_", " "), path, examples)
    return report_df
