"""Statistical analysis of municipalities: correlations, PCA weights, regression and clustering."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacegrid.functions.numeric import row_sum
from pacegrid.operators.kmeans import kmeans
from pacegrid.operators.linear import (
    first_principal_component,
    fit_least_squares,
    compute_moments,
    compute_moments_by_model,
    pearson,
)
from pacegrid.operators.ordering import number_rows, compute_value_positions
from pacegrid.operators.relational import create_local_df
from pacegrid.operators.scaling import scale_columns, zscore_scaler
from pacegrid.plans.municipal import (
    INDICATORS,
    MEAN_READING_COLUMNS,
    compute_municipal_indicators,
    step_means,
    with_facility_ratio,
    with_mean_readings,
)
from pacegrid.schemas import ACTIVITY_TYPES
from pacegrid.sources.tables import Source, open_tables
from pacegrid.storage import checkpoint, materialize

ACTIVITY_LEVELS = ("low", "medium", "high")
REGRESSION_TERMS = ("ratio", "sporty_pop", "log_population")
REGRESSION_RESULT_SCHEMA = """
    target string, term string, coefficient double, municipalities bigint, r_squared double"""


def indicator_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Pearson and Spearman correlations for every pair of municipal indicators.

    Nulls are dropped pairwise, so ranks are recomputed for each pair. Ties are assigned their
    average rank.
    """
    indicator_pairs = list(combinations(sorted(INDICATORS), 2))
    pair_keys = ["indicator_a", "indicator_b"]
    pair_structs = [
        F.struct(*map(F.lit, pair), *pair).cast(
            "struct<indicator_a: string, indicator_b: string, a: double, b: double>"
        )
        for pair in indicator_pairs
    ]
    indicators = materialize(
        compute_municipal_indicators(open_tables(spark, source)).select(*INDICATORS)
    )
    pair_values = indicators.select(F.inline(F.array(*pair_structs))).dropna()

    unpivoted = pair_values.unpivot(pair_keys, ["a", "b"], "side", "value")
    positions = compute_value_positions(unpivoted, [*pair_keys, "side"], "value")
    mean_rank = F.col("last_position") - (F.col("copies") - 1) / 2
    ranks = materialize(
        positions.select("side", *pair_keys, "value", mean_rank.alias("rank"))
    )
    for side in "ab":
        side_ranks = (
            ranks.filter(F.col("side") == side)
            .drop("side")
            .toDF(*pair_keys, side, f"rank_{side}")
        )
        pair_values = pair_values.join(side_ranks, [*pair_keys, side])

    correlations = pair_values.groupBy(*pair_keys).agg(
        F.count("*").alias("municipalities"),
        pearson("a", "b").alias("pearson"),
        pearson("rank_a", "rank_b").alias("spearman"),
    )
    all_pairs = create_local_df(
        spark, indicator_pairs, "indicator_a string, indicator_b string"
    )
    return all_pairs.join(correlations, pair_keys, "left").fillna({"municipalities": 0})


def index_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Derive indicator weights from the first principal component instead of weighting equally.

    Each weight is the squared loading, and ``explained`` is the explained variance ratio. All
    values are null if any indicator has zero variance across municipalities with complete data.
    """
    moments = compute_moments(
        compute_municipal_indicators(open_tables(spark, source)), INDICATORS
    )
    component = first_principal_component(moments) if moments else None
    loadings, explained_ratio = component or ([None] * len(INDICATORS), None)
    rows = [
        (name, loading, explained_ratio) for name, loading in zip(INDICATORS, loadings)
    ]
    return create_local_df(
        spark, rows, "indicator string, loading double, explained double"
    ).select("indicator", "loading", F.pow("loading", 2).alias("weight"), "explained")


def activity_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Regress each mean reading on facility density, sports participation and log population.

    Fits three ordinary least squares models over the municipalities from a single aggregation.
    Coefficients are null for a model with no unique solution.
    """
    tables = open_tables(spark, source)
    observations = (
        tables["municipalities"]
        .transform(with_facility_ratio, tables["places"])
        .transform(with_mean_readings, tables["activity_docs"])
        .withColumn("log_population", F.log("population"))
        .unpivot(list(REGRESSION_TERMS), list(MEAN_READING_COLUMNS), "target", "value")
    )
    moments_by_target = compute_moments_by_model(
        observations, "target", [*REGRESSION_TERMS, "value"]
    )
    terms, rows = ["intercept", *REGRESSION_TERMS], []
    for target in MEAN_READING_COLUMNS:
        moments = moments_by_target.get(target)
        fit = fit_least_squares(moments) if moments else None
        coefficients = [fit.intercept, *fit.slopes] if fit else [None] * len(terms)
        fit_stats = moments.count if moments else 0, fit.r_squared if fit else None
        rows += [
            (target, term, value, *fit_stats)
            for term, value in zip(terms, coefficients)
        ]
    return create_local_df(spark, rows, REGRESSION_RESULT_SCHEMA)


def activity_level_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify municipalities as low, medium or high using natural breaks in mean daily steps.

    The breaks come from k-means, initialized at the median of each tertile.
    """
    means = checkpoint(step_means(open_tables(spark, source)).drop("municipality"))
    sextile_position = 6 * F.col("last_position") / F.col("group_size")
    tertile_medians = (
        F.min(F.when(sextile_position >= sextile, F.col("mean_steps")))
        for sextile in (1, 3, 5)
    )
    initial_centroids = (
        compute_value_positions(means, [], "mean_steps").agg(*tertile_medians).first()
    )
    model = kmeans(
        means, ["mean_steps"], [[centroid] for centroid in initial_centroids]
    )
    centroids = F.lit([centroid for (centroid,) in model.centres]).cast("array<double>")
    return means.select(
        "*",
        F.lit(list(ACTIVITY_LEVELS))[model.label].alias("activity_level"),
        centroids[model.label].alias("centre"),
    )


def _quantile_centroids(
    points: DataFrame, columns: list[str], num_buckets: int
) -> list[list[float]]:
    """Return the centroids of quantile buckets ordered by the sum of ``columns``.

    If the rows do not divide evenly, the first buckets each get one extra row.
    """
    ranked = number_rows(points, [row_sum(map(F.col, columns)), "istat"], rank=[])
    bucket_size, remainder = divmod(points.count(), num_buckets)
    upper_bounds = (
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, num_buckets + 1)
    )
    bucket = row_sum(
        (F.col("rank") > bound).cast("int") for bound in upper_bounds
    ).alias("band")
    centroids = ranked.groupBy(bucket).agg(
        F.array(*map(F.avg, columns)).alias("centre")
    )
    return [row.centre for row in sorted(centroids.collect())] or [[0.0] * len(columns)]


def municipality_clusters(
    spark: SparkSession, source: Source, clusters: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Cluster municipalities into activity profiles by their standardized mean readings.

    K-means is initialized from quantile buckets of overall activity, so it is deterministic and
    never does worse than those buckets. It stops when an iteration's relative cost reduction is
    below ``tolerance``. Clusters are numbered from 1 in ascending order of mean steps.
    """
    tables = open_tables(spark, source)
    means = with_mean_readings(
        tables["municipalities"].select("istat"), tables["activity_docs"]
    )
    scaling_spec = {
        f"z_{name}": (f"mean_{name}", zscore_scaler(constant=0.0))
        for name in ACTIVITY_TYPES
    }
    columns = list(scaling_spec)
    points = checkpoint(
        scale_columns(checkpoint(means.dropna()), scaling_spec).select(
            "istat", *columns
        )
    )
    model = kmeans(
        points,
        columns,
        _quantile_centroids(points, columns, clusters),
        tolerance=tolerance,
    )
    sorted_clusters = sorted(
        (centroid, label)
        for label, centroid in enumerate(model.centres)
        if model.sizes[label]
    )
    number_by_label = {
        label: number for number, (_, label) in enumerate(sorted_clusters, 1)
    }
    cluster_numbers = F.lit(
        [number_by_label.get(label, 0) for label in range(len(model.centres))]
    )
    return points.withColumn("cluster_no", cluster_numbers[model.label])
