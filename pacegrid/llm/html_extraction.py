"""Extract the main text of web pages using the most common content paths of each host.

A single page is unreliable: its article may be shorter than its sidebar. Pages on the same host
share templates, so each page votes for the generalised tag-class path of its best container. Spark
counts the votes per host, and the top-ranked paths are used to extract every page.

Votes are deduplicated by content first, which spreads very large hosts across partitions. The pages
are shuffled only if the selected paths are too large to broadcast, and Spark can split skewed hosts
in that join.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacegrid.llm.columns import text_or_empty, unique_column_name
from pacegrid.llm.html_blocks import ParsedPage
from pacegrid.llm.tasks import limit_arrow_batch_size
from pacegrid.operators.ordering import top_k
from pacegrid.storage import materialize

_EXTRACTION_SCHEMA = pa.struct({"path": pa.string(), "text": pa.string()})


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info, port or ``www.``, or null if absent."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]+)"
    )
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def _compute_path_votes(pages: pa.Array) -> pa.Array:
    """Return the path of each page's best container and a hash of its text."""
    parse_cache, votes = {}, []
    for html in pages.to_pylist():
        page = ParsedPage(html, parse_cache)
        best = page.best_container()
        digest = best and xxhash.xxh64_hexdigest(page.text_of([best]).encode())
        votes.append((best and best.path_text(), digest))
    return pa.array(votes, _EXTRACTION_SCHEMA)


def _extract_page(page: ParsedPage, winners: list[str]) -> tuple[str | None, str]:
    for path in winners:
        if containers := page.containers_at(path):
            return path, page.text_of(containers)
    best = page.best_container()
    return (best.path_text(), page.text_of([best])) if best else (None, "")


def _extract_batch(pages: pa.Array, winners: pa.Array) -> pa.Array:
    parse_cache = {}
    rows = zip(pages.to_pylist(), winners.to_pylist())
    results = [
        _extract_page(ParsedPage(html, parse_cache), paths or [])
        for html, paths in rows
    ]
    return pa.array(results, _EXTRACTION_SCHEMA)


def select_content_paths(
    pages: DataFrame,
    templates_per_host: int = 4,
    min_votes: int = 2,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the top content ``paths`` per ``host``, ordered by descending votes, then by path.

    A path gets one vote per distinct text. Boilerplate that outscores the article on many pages
    therefore counts only once, as do duplicate pages.
    """
    vote = F.arrow_udf(_compute_path_votes, "struct<path: string, text: string>")(
        text_or_empty(html_column)
    )
    votes = pages.select(
        extract_host(url_column).alias("host"), F.inline(F.array(vote))
    ).dropna()
    vote_counts = (
        votes.distinct()
        .groupBy("host", "path")
        .count()
        .filter(F.col("count") >= min_votes)
    )
    ranked = top_k(
        vote_counts, ["host"], [F.desc("count"), "path"], templates_per_host, "rank"
    )
    sorted_paths = F.sort_array(F.collect_list(F.struct("rank", "path")))["path"]
    return materialize(ranked.groupBy("host").agg(sorted_paths.alias("paths")))


def extract_main_text(
    pages: DataFrame,
    winners: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's main ``text`` and the ``content_path`` it was extracted from.

    The text has one line per block, with character references decoded and whitespace collapsed. It
    comes from the host's first matching path in ``winners``, which defaults to the result of
    ``select_content_paths`` on the same pages. Pages with no matching path or no host fall back to
    their own best container.

    Null pages, empty pages and pages without prose yield empty text and a null path. Pages are
    parsed in full regardless of length or depth. Duplicate rows are preserved, existing columns with
    the output names are overwritten, and empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(pages.sparkSession)
    if winners is None:
        winners = select_content_paths(
            pages, url_column=url_column, html_column=html_column
        )
    host_column, paths_column, result_column = (
        unique_column_name(pages, stem) for stem in ("host", "paths", "found")
    )
    extract_udf = F.arrow_udf(_extract_batch, "struct<path: string, text: string>")
    host_paths = winners.select(
        F.col("host").alias(host_column), F.col("paths").alias(paths_column)
    )
    return (
        pages.join(host_paths, extract_host(url_column) == F.col(host_column), "left")
        .withColumn(
            result_column, extract_udf(text_or_empty(html_column), paths_column)
        )
        .withColumns(
            {
                "text": F.col(result_column)["text"],
                "content_path": F.col(result_column)["path"],
            }
        )
        .drop(host_column, paths_column, result_column)
    )
