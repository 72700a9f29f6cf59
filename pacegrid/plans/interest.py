"""Regional web search interest in sport keywords."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.days import DayRange
from pacegrid.operators.scaling import min_max_scaler, scale_columns
from pacegrid.plans.regions import filter_and_normalize_regions, region_rank
from pacegrid.sources.tables import Source, Tables, open_tables

# Keyword columns of ``search_interest``, and the keyword used in the index.
KEYWORDS = ("sport", "palestra", "nuoto")
INDEX_KEYWORD = "sport"


def keyword_interest(
    tables: Tables, keywords: Sequence[str], date_filter: Column
) -> DataFrame:
    """Return the maximum interest per date, region and keyword, filtered by ``date_filter``."""
    return (
        filter_and_normalize_regions(
            tables["search_interest"].filter(date_filter), tables
        )
        .unpivot(["search_date", "region"], list(keywords), "keyword", "interest")
        .filter(F.col("interest").isNotNull())
        .groupBy("search_date", "region", "keyword")
        .agg(F.max("interest").alias("interest"), F.count("*").alias("fetches"))
    )


def latest_interest(
    tables: Tables, keywords: Sequence[str] = (INDEX_KEYWORD,)
) -> DataFrame:
    """Return ``keyword_interest`` for the latest date in the table."""
    latest_date = tables["search_interest"].agg(F.max("search_date")).scalar()
    return keyword_interest(tables, keywords, F.col("search_date") == latest_date)


def score_interest(interest: DataFrame) -> DataFrame:
    """Add ``norm_interest``, min-max scaled per date and keyword and rounded to 2 decimals."""
    scaling_spec = {"norm_interest": ("interest", min_max_scaler(digits=2))}
    return scale_columns(
        interest, scaling_spec, ["search_date", "keyword"], small_groups=True
    )


def search_interest_scan(
    spark: SparkSession,
    source: Source,
    keywords: Sequence[str] = KEYWORDS,
    between: DayRange | None = None,
) -> DataFrame:
    """Return stored search interest with one row per date, region and keyword.

    Repeated fetches are deduplicated by taking the maximum. Zeros indicate low search volume and
    are retained.
    """
    date_filter = F.col("search_date").between(*between) if between else F.lit(True)
    return keyword_interest(open_tables(spark, source), keywords, date_filter)


def interest_score(
    spark: SparkSession, source: Source, keyword: str = INDEX_KEYWORD
) -> DataFrame:
    """Return each region's search interest on the latest date, both raw and scaled to [0, 1]."""
    latest = latest_interest(open_tables(spark, source), [keyword])
    return score_interest(latest).select("region", "interest", "norm_interest")


def search_interest_ranking(
    spark: SparkSession, source: Source, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Rank regions by search interest on the latest date, separately for each keyword."""
    rank = region_rank("interest", ["keyword"]).alias("interest_rank")
    latest = latest_interest(open_tables(spark, source), keywords)
    return latest.select("keyword", "region", "interest", rank)
