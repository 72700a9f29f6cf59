"""Activity scores from the national sport-habits survey.

Scores are rounded at several steps, and floating-point error must not affect rounding ties. All
arithmetic therefore uses decimals, and only the final job results are cast to double.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.numeric import ceil_to, lookup, min_max_scale, sum_or_zero
from pacegrid.functions.text import contains_any
from pacegrid.operators.ordering import number_rows
from pacegrid.operators.relational import cast_decimals_to_double, filter_by_keywords
from pacegrid.schemas import TABLE_SCHEMAS
from pacegrid.sources.files import read_csv, report_findings
from pacegrid.sources.tables import Source, open_tables
from pacegrid.storage import Location, checkpoint, resolve_output_folder

# Weights of the four answers, from no activity to regular sport.
ANSWER_WEIGHTS = {
    "non praticano sport, né attività fisica": 0,
    "solo qualche attività fisica": 1,
    "in modo saltuario": 2,
    "in modo continuativo": 3,
}

# Measure code for values expressed as a percentage of people. Only these rows are scored.
PERCENT_MEASURE_CODE = "HSC"

YEARS = (2020, 2021)

# A territory is northern if its name contains one of these keywords.
NORTHERN_WORDS = (
    "lombardia",
    "emilia",
    "trento",
    "bolzano",
    "friuli",
    "liguria",
    "aosta",
    "piemonte",
    "veneto",
)

# Maps CSV export headers to table column names.
EXPORT_HEADERS = {
    "Territorio": "territory",
    "Tipo dato": "answer",
    "MISURA_AVQ": "measure_code",
    "TIME": "survey_year",
    "Value": "amount",
}


def filter_percent_rows(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter to the rows used for scoring: percentage measures for the given years."""
    return df.filter(
        (F.col("measure_code") == PERCENT_MEASURE_CODE)
        & F.col("survey_year").isin(list(years))
    )


def report_unknown_answers(
    df: DataFrame, years: Sequence[int], output: str, strict: bool = False
) -> None:
    """Report answers missing from ``ANSWER_WEIGHTS``. If ``strict``, also raise when any exist."""
    unknown_df = filter_percent_rows(df, years).filter(
        ~F.col("answer").isin(list(ANSWER_WEIGHTS))
    )
    findings_df = report_findings(
        unknown_df.groupBy("answer").count(), output, "unknown_answers"
    )
    if strict and (sample_rows := findings_df.orderBy("answer").take(10)):
        raise ValueError(
            f"Unknown answers: {', '.join(repr(row.answer) for row in sample_rows)}"
        )


def weighted_sums(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute the weighted sum of the known answers' percentages per territory and year."""
    return (
        filter_percent_rows(df, years)
        .filter(F.col("answer").isin(list(ANSWER_WEIGHTS)))
        .groupBy("territory", "survey_year")
        .agg(
            sum_or_zero(F.col("amount") * lookup("answer", ANSWER_WEIGHTS)).alias(
                "weighted_sum"
            )
        )
    )


def _score(digits: int) -> Column:
    """Scale ``weighted_sum`` from 0 (nobody is active) to 1 (everybody does sport regularly)."""
    max_sum = 100 * max(ANSWER_WEIGHTS.values())
    return F.bround(min_max_scale(F.col("weighted_sum"), 0, max_sum), digits).cast(
        "decimal(18,3)"
    )


def two_year_baseline(df: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Compute ``survey_baseline`` without casting its decimal columns to double."""
    score_cols = [f"score_{year}" for year in years]
    earlier_score, later_score = map(F.col, score_cols)
    yearly_scores = (
        F.max(F.when(F.col("survey_year") == year, _score(3))) for year in years
    )
    half = Decimal("0.5")
    territories_df = checkpoint(
        weighted_sums(df, years)
        .groupBy("territory")
        .agg(*(score.alias(name) for score, name in zip(yearly_scores, score_cols)))
        .filter(later_score.isNotNull())
        .withColumn("score", (earlier_score + later_score) * half)
        .withColumn("sd", F.ceil(F.abs(later_score - earlier_score) * half, 3))
    )
    score, sd = F.col("score"), F.col("sd")
    relative_sd = F.try_divide(F.nullifzero(sd).cast("double"), score)
    spread = territories_df.agg(
        ceil_to(F.avg(relative_sd), 2).cast("decimal(14,2)")
    ).scalar()
    is_imputed = sd.eqNullSafe(0)
    return territories_df.withColumn("spread", spread).select(
        "territory",
        *score_cols,
        "score",
        F.when(is_imputed, F.bround(F.col("spread") * score, 3))
        .otherwise(sd)
        .alias("sd"),
        "spread",
        is_imputed.alias("imputed"),
    )


def survey_scores(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    years: Sequence[int] = YEARS,
    strict: bool = False,
) -> DataFrame:
    """Compute a 0..1 activity score per territory and year from the four answer percentages.

    Rows with an unknown answer are reported and excluded; with ``strict`` they fail the job.
    """
    survey_df = open_tables(spark, source)["survey_rows"]
    report_unknown_answers(
        survey_df, years, resolve_output_folder(spark, output), strict
    )
    return cast_decimals_to_double(
        weighted_sums(survey_df, years).withColumn("score", _score(3))
    )


def survey_score_ranking(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    year: int = YEARS[-1],
) -> DataFrame:
    """Rank territories by one year's score, rounded to 2 decimals, and flag the northern ones."""
    survey_df = open_tables(spark, source)["survey_rows"]
    report_unknown_answers(survey_df, [year], resolve_output_folder(spark, output))
    score = _score(2).cast("double").alias("score")
    scores_df = weighted_sums(survey_df, [year]).select("territory", score)
    ranked_df = number_rows(scores_df, [F.desc("score"), "territory"], score_rank=[])
    return ranked_df.withColumn("northern", contains_any("territory", NORTHERN_WORDS))


def survey_baseline(
    spark: SparkSession, source: Source, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Compute the two-year mean score and standard deviation for each territory in the later year.

    When both years have the same score, a zero deviation would understate the uncertainty. It is
    imputed as the score times ``spread``, the mean relative deviation of the other territories.
    """
    return cast_decimals_to_double(
        two_year_baseline(open_tables(spark, source)["survey_rows"], years)
    )


def northern_survey_rows(
    spark: SparkSession, source: Source, year: int = YEARS[-1]
) -> DataFrame:
    """Return all rows, of any year and measure, for the northern territories scored in ``year``."""
    survey_df = open_tables(spark, source)["survey_rows"]
    northern_df = filter_by_keywords(survey_df, "territory", NORTHERN_WORDS)
    return northern_df.join(
        weighted_sums(northern_df, [year]), "territory", "left_semi"
    )


def read_survey_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Read CSV exports as ``survey_rows``. Column order and extra columns may vary by path."""
    dfs = (
        read_csv(spark, path, TABLE_SCHEMAS["survey_rows"], EXPORT_HEADERS)
        for path in paths
    )
    return reduce(DataFrame.unionByName, dfs)
