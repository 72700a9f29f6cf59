"""Remove passages that the corpus has had before, found by overlapping windows of lines.

Only hashes and positions are shuffled to find the repeats. The first occurrence of each window
comes from an aggregation, so a passage that a third of the corpus shares is reduced in every task
before it moves, and the join that marks its other occurrences can be split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacegrid.llm.columns import evaluate_once, document_key, unique_column_name
from pacegrid.storage import materialize, release

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_RANGES_SCHEMA = "array<struct<start: int, end: int>>"


def _hash_line_windows(text: Column, size: int) -> Column:
    """Each run of ``size`` non-blank lines: two hashes, and its ``start`` and ``end`` line."""

    def hashed(line: Column, number: Column) -> Column:
        content = F.btrim(line, F.lit(_WHITESPACE_CHARS))
        entry = F.struct(F.xxhash64(content).alias("hash"), number.alias("number"))
        return F.when(content != "", entry)

    def window(lines: Column, at: Column) -> Column:
        hashes = [lines[at + step]["hash"] for step in range(size)]
        return F.struct(
            F.xxhash64(*hashes).alias("hash_a"),
            F.xxhash64(F.lit(1), *hashes).alias("hash_b"),
            lines[at]["number"].alias("start"),
            (lines[at + size - 1]["number"] + 1).alias("end"),
        )

    def slide(lines: Column) -> Column:
        starts = F.when(
            F.size(lines) >= size, F.sequence(F.lit(0), F.size(lines) - size)
        )
        return F.transform(starts, lambda at: window(lines, at))

    return evaluate_once(
        F.array_compact(F.transform(F.split(text, "\n"), hashed)), slide
    )


def _merge_ranges(windows: Column) -> Column:
    """Sorted windows as ranges of lines that neither overlap nor touch."""
    opening = F.filter(
        windows,
        lambda own, at: (at == 0) | (own["start"] > F.get(windows, at - 1)["end"]),
    )
    last = F.size(windows) - 1
    closing = F.filter(
        windows,
        lambda own, at: (at == last) | (own["end"] < F.get(windows, at + 1)["start"]),
    )
    return F.arrays_zip(opening["start"], closing["end"]).cast(_RANGES_SCHEMA)


def _remove_line_ranges(lines: Column, cuts: Column) -> Column:
    """The text of the lines between the ranges ``cuts``."""
    starts = F.array_prepend(cuts["end"], 0)
    ends = F.array_append(cuts["start"], F.size(lines))
    kept = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.array_join(F.flatten(kept), "\n")


def _find_duplicate_ranges(
    docs: DataFrame, key: Column, text: Column, size: int
) -> DataFrame:
    """For each ``document`` that repeats a window, the ``ranges`` of lines that repeats cover."""
    windows = materialize(
        docs.select(key.alias("document"), F.inline(_hash_line_windows(text, size)))
    )
    place = F.struct("document", "start")
    content = ["hash_a", "hash_b"]
    repeats = materialize(
        windows.groupBy(content)
        .agg(F.min(place).alias("first"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .drop("occurrences")
    )
    ranges = materialize(
        windows.join(repeats, content)
        .filter(place != F.col("first"))
        .groupBy("document")
        .agg(
            evaluate_once(
                F.sort_array(F.collect_set(F.struct("start", "end"))), _merge_ranges
            ).alias("ranges")
        )
    )
    release(windows, repeats)
    return ranges


def remove_repeated_lines(
    docs: DataFrame,
    window_lines: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut from the texts every line that a later occurrence of a window covers.

    A window is ``window_lines`` consecutive non-blank lines, compared without the white space at
    their ends. Occurrences are ordered by id (null first, ties by the text's hash), then by line,
    so repeats inside one document go too. Blank lines go only from the inside of a removed window.

    Every row is returned with its other columns, the new text, and ``removed_lines``: the ranges
    cut, counted from 0 with the end excluded. An input column of that name is replaced. Null and
    empty texts, and those shorter than a window, stay as they are; a text that is all repeats
    becomes empty. Rows equal in id and text are one document, and each gets its result. The work on
    a text is linear in its length, and no rows give no rows.
    """
    own_key = document_key(id_column, text_column)
    text = F.col(text_column)
    key = unique_column_name(docs, "document")
    ranges = unique_column_name(docs, "ranges")
    found = _find_duplicate_ranges(docs, own_key, text, window_lines).toDF(key, ranges)
    cuts = F.col(ranges)
    shortened = evaluate_once(
        F.split(text, "\n"), lambda lines: _remove_line_ranges(lines, cuts)
    )
    columns = {
        text_column: F.when(cuts.isNull(), text).otherwise(shortened),
        "removed_lines": F.coalesce(cuts, F.array().cast(_RANGES_SCHEMA)),
    }
    # The ranges grow with the corpus, so they are never broadcast; a hash join sorts no text.
    joined = docs.withColumn(key, own_key).join(found.hint("shuffle_hash"), key, "left")
    return joined.withColumns(columns).drop(key, ranges)
