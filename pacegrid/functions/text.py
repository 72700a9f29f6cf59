"""Keyword matching, document keys and address formatting."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether any keyword is a substring of ``text`` (case-insensitive, accent-sensitive)."""
    lower_text = F.lower(text)
    return reduce(
        operator.or_,
        (lower_text.contains(keyword.lower()) for keyword in keywords),
        F.lit(False),
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, collapse punctuation and whitespace to spaces, and trim; null if empty."""
    normalized = F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", " ")
    return F.nullif(F.trim(normalized), F.lit(""))


def build_record_key(
    key_cols: Iterable[str], epoch_s: Column | str, topic: str
) -> Column:
    """Build a document id such as ``5_steps_1659312000.0_activities``."""
    return F.concat_ws("_", *key_cols, F.format_string("%.1f", epoch_s), F.lit(topic))


def format_address(
    city_col: str, province_col: str, region_col: str, country: str
) -> Column:
    """Format three columns and a literal as ``city, province, region, country``, skipping nulls."""
    return F.concat_ws(", ", city_col, province_col, region_col, F.lit(country))
