"""Facility access models: week-ahead forecasts and estimates for non-reporting places."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.days import utc_day
from pacegrid.functions.numeric import is_finite, row_sum
from pacegrid.operators.linear import (
    Moments,
    fit_least_squares,
    compute_moments_by_model,
)
from pacegrid.operators.relational import null_safe_join
from pacegrid.plans.geography import TYPOLOGIES
from pacegrid.sources.tables import Source, Tables, open_tables
from pacegrid.storage import (
    Location,
    join_path,
    materialize,
    resolve_output_folder,
    overwrite_table,
)

log = logging.getLogger("pacegrid")

# Additive smoothing weight that shrinks weekday factors towards 1.
_SMOOTHING_PRIOR = 1.0


def _valid_access_docs(tables: Tables) -> DataFrame:
    accesses = F.col("accesses")
    return tables["access_docs"].filter((accesses >= 0) & is_finite(accesses))


def predict_accesses(history: DataFrame, future: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``baseline`` accesses to the rows of ``future``.

    Both DataFrames need ``place_id``, ``typology`` and ``day``; accesses are read only from
    ``history``. The model multiplies a per-place level by a per-typology weekday factor. Both are
    fitted on square-root-transformed accesses to limit the influence of outliers. The baseline is
    the place's historical mean. Places with no history fall back to the global averages.
    """
    seasonality_keys = ["typology", "weekday"]
    weekday = F.weekday("day")
    weekday_stats = materialize(
        history.groupBy("place_id", "typology", weekday.alias("weekday")).agg(
            F.count("*").alias("reports"),
            F.sum("accesses").alias("visits"),
            F.sum(F.sqrt("accesses")).alias("roots"),
        )
    )
    report_count = F.col("reports")
    unadjusted_level = (F.sum("roots") / F.sum(report_count)).alias("level")
    baseline = (F.sum("visits") / F.sum(report_count)).alias("baseline")
    observed = F.sum("roots")
    expected = F.sum(report_count * F.col("level"))
    factors = materialize(
        weekday_stats.join(
            weekday_stats.groupBy("place_id").agg(unadjusted_level), "place_id"
        )
        .groupBy(*seasonality_keys)
        .agg(
            ((observed + _SMOOTHING_PRIOR) / (expected + _SMOOTHING_PRIOR)).alias(
                "factor"
            )
        )
    )
    place_levels = materialize(
        null_safe_join(weekday_stats, factors, seasonality_keys)
        .groupBy("place_id")
        .agg(
            (observed / F.sum(report_count * F.col("factor"))).alias("level"), baseline
        )
    )
    sqrt_pred = F.coalesce("level", "overall.level", F.lit(0.0)) * F.coalesce(
        "factor", F.lit(1.0)
    )
    return (
        null_safe_join(
            future.withColumn("weekday", weekday), factors, seasonality_keys, "left"
        )
        .join(place_levels, "place_id", "left")
        .withColumn(
            "overall", weekday_stats.agg(F.struct(unadjusted_level, baseline)).scalar()
        )
        .select(
            *future.columns,
            (sqrt_pred * sqrt_pred).alias("predicted"),
            F.coalesce("baseline", "overall.baseline", F.lit(0.0)).alias("baseline"),
        )
    )


def access_forecast(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    horizon: int = 7,
) -> DataFrame:
    """Backtest on the last ``horizon`` days of data and return predictions alongside actuals.

    The forecast is written to ``access_forecast``. The mean absolute errors of the model and the
    per-place mean baseline are logged and written to ``reports/forecast_error``.
    """
    output = resolve_output_folder(spark, output)
    reports = _valid_access_docs(open_tables(spark, source)).select(
        "doc_id", "place_id", "typology", utc_day().alias("day"), "accesses"
    )
    cutoff_date = F.lit(reports.agg(F.date_sub(F.max("day"), horizon)).first()[0]).cast(
        "date"
    )
    history = reports.filter(F.col("day") <= cutoff_date)
    holdout = reports.filter(F.col("day") > cutoff_date)
    forecast = overwrite_table(
        predict_accesses(history, holdout), join_path(output, "access_forecast")
    )
    errors = forecast.agg(
        F.avg(F.abs(F.col("predicted") - F.col("accesses"))).alias("model_error"),
        F.avg(F.abs(F.col("baseline") - F.col("accesses"))).alias("baseline_error"),
    )
    metrics = overwrite_table(
        errors, join_path(output, "reports", "forecast_error")
    ).first()
    log.info("Mean absolute error: %s for the forecast, %s for the baseline", *metrics)
    return forecast.drop("typology", "baseline")


def _place_features(tables: Tables) -> tuple[DataFrame, list[str]]:
    """Return numeric features and their names for places in known municipalities.

    Missing municipality features are mean-imputed, and typology is one-hot encoded.
    """
    exprs = {
        "log_population": F.log("population"),
        "sporty_share": F.col("sporty_pop").cast("double"),
    }
    municipalities = tables["municipalities"]
    averages = F.struct(*(F.avg(value).alias(name) for name, value in exprs.items()))
    imputed = municipalities.withColumn(
        "average", municipalities.agg(averages).scalar()
    ).select(
        "istat",
        *(
            F.coalesce(x, f"average.{name}", F.lit(0.0)).alias(name)
            for name, x in exprs.items()
        ),
    )
    one_hot_cols = [
        (F.col("typology") == name).cast("double").alias(name) for name in TYPOLOGIES
    ]
    features = (
        tables["places"]
        .join(imputed, "istat")
        .select("place_id", *exprs, *one_hot_cols)
    )
    return features, features.columns[1:]


def _clipped_demand_prediction(
    moments: Moments | None, feature_cols: list[str]
) -> Column:
    """Fit a ridge regression and return its predicted accesses, or 0 without training data.

    On the log scale, predictions are clipped to [0, training mean + 5 standard deviations].
    """
    if moments is None:
        return F.lit(0.0)
    fit = fit_least_squares(moments, ridge=1.0)
    log_pred = fit.intercept + row_sum(
        F.col(x) * coef for x, coef in zip(feature_cols, fit.slopes)
    )
    upper_bound = float(moments.means[-1] + 5 * moments.deviations[-1])
    return F.expm1(F.greatest(F.least(log_pred, F.lit(upper_bound)), F.lit(0.0)))


def access_demand_model(
    spark: SparkSession, source: Source, folds: int = 5
) -> DataFrame:
    """Estimate each facility's typical accesses using only its typology and municipality.

    The model is a ridge regression of log accesses on typology, log population and sporty share.
    Predictions are out-of-fold, so the error on reporting places estimates the error on
    non-reporting ones. All folds are trained in a single aggregation.
    """
    tables = open_tables(spark, source)
    features, feature_cols = _place_features(tables)
    observed = (
        _valid_access_docs(tables)
        .groupBy("place_id")
        .agg(F.avg("accesses").alias("observed"))
    )
    fold = F.pmod("place_id", F.lit(folds)).cast("int")
    places = materialize(
        features.join(observed, "place_id", "left").withColumn("fold", fold)
    )
    training = (
        places.withColumn("model", F.explode(F.lit(list(range(folds)))))
        .filter(F.col("model") != F.col("fold"))
        .withColumn("log_accesses", F.log1p("observed"))
    )
    moments = compute_moments_by_model(
        training, "model", [*feature_cols, "log_accesses"]
    )
    fold_preds = F.array(
        *(
            _clipped_demand_prediction(moments.get(i), feature_cols)
            for i in range(folds)
        )
    )
    predicted = fold_preds[F.col("fold")].alias("predicted")
    return places.select("place_id", "fold", "observed", predicted)
