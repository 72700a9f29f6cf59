"""Test sketches, samples and fitted models against exact results and held-out data."""

import csv
import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacegrid import Tables
from pacegrid.operators.linear import (
    first_principal_component,
    fit_least_squares,
    compute_moments,
)
from pacegrid.operators.relational import create_local_df
from pacegrid.plans import activity, devices, forecasts, patterns, screening
from pacegrid.plans.municipal import INDICATORS, MEAN_READING_COLUMNS
from pacegrid.storage import materialize
from tests.awkward import SECONDS_PER_DAY, FIRST_DAY, MIDNIGHT_EPOCH
from tests.support import (
    assert_rows_equal,
    run_sql_definition,
    query,
    sorted_rows,
    make_tables,
)

ONE_MUNICIPALITY = [(1, None, None, "R", None, None, None)]


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates: dict, exact: dict):
    assert estimates.keys() == exact.keys()
    for key, count in exact.items():
        assert estimates[key] >= 1 and abs(estimates[key] - count) <= max(
            3, 0.05 * count
        ), key


def test_approx_active_devices_are_close_to_exact_counts(spark, source):
    readings = run_sql_definition(source, "regional_device_readings").to_pandas()
    exact = readings.groupby(["region", "activity_type"]).device.nunique().to_dict()
    exact |= (
        readings.assign(feed="any")
        .groupby(["region", "feed"])
        .device.nunique()
        .to_dict()
    )
    actual = sorted_rows(devices.approx_active_devices(spark, source))
    assert_close_counts({row[:2]: row[2] for row in actual}, exact)


def test_sketches_stay_within_error_bound_at_high_cardinality(spark):
    uploads = spark.range(300_000).selectExpr(
        "string(id DIV 2) AS device",
        "1 AS city_code",
        "date_add(date'2022-08-01', int(id % 2)) AS log_date",
        "1 AS steps",
        "int(NULL) AS squats",
        "int(NULL) AS pushups",
        "timestamp_ntz'2022-08-03' AS received_at",
    )
    logs = materialize(uploads)
    tables = make_tables(spark, municipalities=ONE_MUNICIPALITY)
    active_counts = sorted_rows(
        devices.approx_active_devices(spark, tables | {"device_logs": logs})
    )
    duplicated_tables = tables | {"device_logs": logs.union(logs).repartition(3)}
    assert (
        sorted_rows(devices.approx_active_devices(spark, duplicated_tables))
        == active_counts
    )
    weekly_counts = sorted_rows(devices.approx_weekly_devices(spark, duplicated_tables))
    assert [
        n for row in active_counts + weekly_counts for n in row[2:]
    ] == pytest.approx([150_000] * 6, rel=0.05)


def test_approx_weekly_devices_counts_distinct_devices(spark, source):
    device_days = set(
        sorted_rows(
            run_sql_definition(source, "regional_device_readings"),
            "region",
            "log_date",
            "device",
        )
    )
    device_days = {row for row in device_days if row[1]}
    daily_counts = Counter(row[:2] for row in device_days)
    device_windows = {
        (region, day + timedelta(n), device)
        for region, day, device in device_days
        for n in range(7)
    }
    weekly_counts = Counter(
        row[:2] for row in device_windows if row[:2] in daily_counts
    )
    actual = sorted_rows(devices.approx_weekly_devices(spark, source))
    assert_close_counts({row[:2]: row[2] for row in actual}, daily_counts)
    assert_close_counts({row[:2]: row[3] for row in actual}, weekly_counts)


def test_approx_quantiles_are_input_values_within_rank_error(spark, source):
    groups = (
        run_sql_definition(source, "canonical_readings")
        .to_pandas()
        .groupby(["region", "activity_type"])
    )
    actual = sorted_rows(activity.approx_reading_quantiles(spark, source))
    assert len(actual) == 5 * groups.ngroups
    for region, activity_type, percentile, size, quantity in actual:
        values = groups.get_group((region, activity_type)).quantity.to_numpy()
        fraction = percentile / 100
        assert size == len(values) and quantity in values
        assert (values <= quantity).sum() >= (fraction - 0.005) * size - 1
        assert (values < quantity).sum() <= (fraction + 0.005) * size + 1


def test_sample_is_deterministic_subset_of_readings(spark, source, tmp_path):
    readings = run_sql_definition(source, "regional_device_readings")
    groups = readings.to_pandas().groupby(["region", "activity_type"])
    actual = sorted_rows(
        devices.sampled_regional_means(spark, source, tmp_path, size=30)
    )
    tables = Tables(spark, source)
    reordered = tables.replace(device_logs=tables["device_logs"].orderBy(F.rand(1)))
    assert actual == sorted_rows(
        devices.sampled_regional_means(spark, reordered, size=30)
    )
    assert len(actual) == groups.ngroups
    for region, activity_type, group_size, sample_size, mean in actual:
        values = groups.get_group((region, activity_type)).quantity.to_numpy()
        assert (group_size, sample_size) == (len(values), min(30, len(values)))
        margin = (
            6 * values.std() / math.sqrt(sample_size)
            if sample_size < group_size
            else 1e-9
        )
        assert abs(mean - values.mean()) <= margin
    sampled_readings = Counter(
        (row["device"], row["activity_type"], int(row["quantity"]))
        for file in tmp_path.glob("sampled_readings/part-*")
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    )
    assert sampled_readings.total() == sum(row[3] for row in actual)
    assert sampled_readings <= Counter(
        sorted_rows(readings, "device", "activity_type", "quantity")
    )


def test_index_weights_match_first_principal_component(spark, source):
    indicators = (
        run_sql_definition(source, "municipal_figures")
        .to_pandas()[list(INDICATORS)]
        .dropna()
    )
    _, singular_values, (loadings, *_) = np.linalg.svd(
        (indicators - indicators.mean()) / indicators.std()
    )
    loadings *= np.sign(loadings[np.abs(loadings).argmax()])
    explained_variance_ratio = singular_values[0] ** 2 / (singular_values**2).sum()
    expected = [
        (name, x, x * x, explained_variance_ratio)
        for name, x in zip(INDICATORS, loadings)
    ]
    assert_rows_equal(sorted_rows(patterns.index_weights(spark, source)), expected)


def test_regression_matches_numpy_least_squares(spark, source):
    shares = query(
        source, "SELECT istat, sporty_pop::DOUBLE AS sporty_pop FROM municipalities"
    )
    metrics = (
        run_sql_definition(source, "municipal_figures")
        .to_pandas()
        .merge(shares.to_pandas())
    )
    terms = ["intercept", *patterns.REGRESSION_TERMS]
    expected = []
    for target in MEAN_READING_COLUMNS:
        rows = metrics[metrics.population > 0].dropna(subset=[target, "sporty_pop"])
        rows = rows.assign(intercept=1.0, log_population=np.log(rows.population))
        coefficients, (rss,), *_ = np.linalg.lstsq(rows[terms], rows[target])
        r_squared = 1 - rss / rows[target].var(ddof=0) / len(rows)
        expected += [
            (target, term, x, len(rows), r_squared)
            for term, x in zip(terms, coefficients)
        ]
    assert_rows_equal(
        sorted_rows(patterns.activity_regression(spark, source)), expected
    )


def test_fits_handle_collinear_and_constant_columns(spark):
    rows = [(x, 0.1 * x + 7, 0.3, x * x) for x in (1.0, 2.0, 4.0, 9.0)]
    df = create_local_df(spark, rows, "x double, echo double, flat double, y double")
    assert fit_least_squares(compute_moments(df, ["x", "echo", "y"])) is None
    assert fit_least_squares(compute_moments(df, ["x", "flat", "y"])) is None
    assert (
        fit_least_squares(compute_moments(df, ["x", "flat", "y"]), ridge=1).slopes[1]
        == 0
    )
    assert fit_least_squares(compute_moments(df, ["x", "flat"])).r_squared is None
    assert first_principal_component(compute_moments(df, ["x", "flat"])) is None


def natural_breaks(means: dict) -> list[tuple]:
    values = np.array(list(means.values()))
    centroids = np.sort(values)[
        [math.ceil(len(values) * sixths / 6) - 1 for sixths in (1, 3, 5)]
    ]
    labels = None
    for _ in range(100):
        previous_labels, labels = labels, np.abs(values[:, None] - centroids).argmin(
            axis=1
        )
        for label in set(labels):
            centroids[label] = values[labels == label].mean()
        if np.array_equal(previous_labels, labels):
            break
    levels = patterns.ACTIVITY_LEVELS
    return [(*item, levels[n], centroids[n]) for item, n in zip(means.items(), labels)]


def test_activity_levels_match_reference_kmeans(spark, source):
    means = sorted_rows(
        run_sql_definition(source, "municipal_means"), "istat", "mean_steps"
    )
    expected = natural_breaks({code: mean for code, mean in means if mean is not None})
    assert_rows_equal(
        sorted_rows(patterns.activity_level_classes(spark, source)), expected
    )


def test_activity_levels_with_equal_initial_centroids(spark):
    means = dict(enumerate([5, 5, 5, 5, 5, 5, 5, 6, 40]))
    tables = make_tables(
        spark,
        municipalities=[(code, *[None] * 6) for code in means],
        activity_docs=[
            (str(n), MIDNIGHT_EPOCH, n, None, "steps", [("d", x)])
            for n, x in means.items()
        ],
    )
    expected = natural_breaks({code: float(mean) for code, mean in means.items()})
    assert_rows_equal(
        sorted_rows(patterns.activity_level_classes(spark, tables)), expected
    )


def test_clustering_cost_does_not_exceed_quartile_baseline(spark, source):
    means = (
        run_sql_definition(source, "municipal_means")
        .to_pandas()
        .dropna()
        .set_index("istat")
        .sort_index()
    )
    points = ((means - means.mean()) / means.std()).to_numpy()
    actual = (
        patterns.municipality_clusters(spark, source).toPandas().sort_values("istat")
    )
    assert actual.filter(like="z_").to_numpy() == pytest.approx(points)

    def compute_cost(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    clusters = [
        points[actual.cluster_no == n] for n in range(1, actual.cluster_no.max() + 1)
    ]
    assert compute_cost(clusters) <= compute_cost(
        np.array_split(points[points.sum(axis=1).argsort()], 4)
    )
    assert np.all(np.diff([cluster[:, 0].mean() for cluster in clusters]) > 0)


def test_forecast_outperforms_per_place_mean(spark, sample_tables, tmp_path):
    reports = (
        run_sql_definition(sample_tables, "canonical_accesses")
        .to_pandas()
        .query("accesses >= 0")
    )
    train = reports[reports.day <= reports.day.max() - timedelta(7)]
    predictions = forecasts.access_forecast(spark, sample_tables, tmp_path).toPandas()
    assert sorted(predictions.doc_id) == sorted(reports.drop(train.index).doc_id)
    place_means = predictions.place_id.map(train.groupby("place_id").accesses.mean())
    baseline_mae = (
        (place_means.fillna(train.accesses.mean()) - predictions.accesses).abs().mean()
    )
    mae = (predictions.predicted - predictions.accesses).abs().mean()
    assert mae <= 0.5 * baseline_mae
    error_report = spark.read.parquet(str(tmp_path / "reports" / "forecast_error"))
    assert_rows_equal(sorted_rows(error_report), [(mae, baseline_mae)])


def with_scaled_accesses(spark, source, condition) -> Tables:
    tables = Tables(spark, source)
    scaled = F.col("accesses") * F.when(condition, 100).otherwise(1)
    return tables.replace(
        access_docs=tables["access_docs"].withColumn("accesses", scaled)
    )


def test_forecast_has_no_leakage_from_test_week(spark, awkward_tables):
    scaled_tables = with_scaled_accesses(
        spark, awkward_tables, F.col("epoch_s") >= MIDNIGHT_EPOCH + 3 * SECONDS_PER_DAY
    )
    predictions = sorted_rows(
        forecasts.access_forecast(spark, awkward_tables), "doc_id", "predicted"
    )
    assert predictions and all(
        0 <= predicted < math.inf for _, predicted in predictions
    )
    assert_rows_equal(
        sorted_rows(
            forecasts.access_forecast(spark, scaled_tables), "doc_id", "predicted"
        ),
        predictions,
    )
    untrained = forecasts.access_forecast(spark, awkward_tables, horizon=30)
    assert set(sorted_rows(untrained, "predicted")) == {(0.0,)}


def test_demand_model_outperforms_out_of_fold_mean(spark, sample_tables):
    predictions = forecasts.access_demand_model(spark, sample_tables).toPandas()
    expected = query(
        sample_tables,
        """SELECT place_id, (place_id % 5)::INT, avg(accesses) FILTER (accesses >= 0)
        FROM places JOIN municipalities USING (istat) LEFT JOIN access_docs USING (place_id)
        GROUP BY ALL ORDER BY place_id""",
    )
    actual = predictions.sort_values("place_id")[
        ["place_id", "fold", "observed"]
    ].to_numpy()
    assert actual == pytest.approx(expected.to_pandas().to_numpy(), nan_ok=True)
    baseline = predictions.fold.map(
        lambda fold: predictions.observed[predictions.fold != fold].mean()
    )
    mae = (predictions.predicted - predictions.observed).abs().mean()
    assert mae <= 0.5 * (baseline - predictions.observed).abs().mean()


def test_demand_model_has_no_leakage_from_held_out_fold(spark, awkward_tables):
    scaled_tables = with_scaled_accesses(
        spark, awkward_tables, F.pmod("place_id", F.lit(5)) == 2
    )
    before, after = (
        sorted_rows(
            forecasts.access_demand_model(spark, tables),
            "place_id",
            "fold",
            "predicted",
        )
        for tables in (awkward_tables, scaled_tables)
    )
    assert all(0 <= predicted < math.inf for *_, predicted in before)
    assert {old[1] for old, new in zip(before, after) if old != pytest.approx(new)} == {
        0,
        1,
        3,
        4,
    }


# Synthetic faults: each maps (day, true step count) to the (city, step count) a device reports.
FAULTS = {
    "inflated": lambda day, true_steps: (1, true_steps * 60),
    "deflated": lambda day, true_steps: (1, true_steps // 100),
    "spike": lambda day, true_steps: (1, true_steps * (30 if day == 4 else 1)),
    "frozen": lambda day, true_steps: (1, 5000),
    "invalid": lambda day, true_steps: (1, true_steps if day < 3 else -1),
    "roaming": lambda day, true_steps: (day, true_steps),
}


@pytest.fixture(scope="module")
def panel_with_faults(spark):
    rng, logs = random.Random(6), []
    for device in [*FAULTS, *(f"honest {n}" for n in range(300))]:
        base_steps = 5000 * (1 if device in FAULTS else rng.lognormvariate(0, 0.4))
        for day in range(14 if device in FAULTS else rng.randint(1, 14)):
            true_steps = int(base_steps * rng.lognormvariate(0, 0.25))
            city, steps = (
                FAULTS[device](day, true_steps) if device in FAULTS else (1, true_steps)
            )
            logs.append(
                (
                    device,
                    city,
                    FIRST_DAY + timedelta(day),
                    steps,
                    None,
                    None,
                    datetime.min,
                )
            )
    logs += [logs[-1]] * 50 + [("homeless", None, None, None, 0, None, datetime.min)]
    return logs, make_tables(spark, device_logs=logs, municipalities=ONE_MUNICIPALITY)


def test_flags_every_fault_type_without_false_positives(spark, panel_with_faults):
    _, tables = panel_with_faults
    actual = sorted_rows(
        screening.implausible_devices(spark, tables), "device", "signal", "flagged"
    )
    assert len(actual) == 307
    assert {row[:2] for row in actual if row[2]} == {(fault, fault) for fault in FAULTS}


def test_screened_means_exclude_flagged_devices(spark, panel_with_faults):
    logs, tables = panel_with_faults
    raw_mean = np.mean([row[3] for row in logs if row[1] == 1])
    screened_mean = np.mean([row[3] for row in logs if row[0].startswith("honest")])
    actual = sorted_rows(screening.screened_regional_means(spark, tables))
    assert_rows_equal(
        actual, [("R", "steps", raw_mean, screened_mean, raw_mean / screened_mean - 1)]
    )


def test_screening_covers_all_readings_and_short_histories(spark, panel_with_faults):
    def make_logs(device, counts, received_at=datetime.min):
        days = (FIRST_DAY + timedelta(day) for day in range(len(counts)))
        return [
            (device, 1, day, count, None, None, received_at)
            for day, count in zip(days, counts)
        ]

    normal_steps = [5000 + 137 * (day % 5) for day in range(14)]
    # Synthetic faults, plus healthy devices with one bad reading or very little history.
    faulty_logs = [
        *make_logs("replaced", [10**9 + day for day in range(14)]),
        *make_logs("replaced", normal_steps, datetime(2030, 1, 1)),
        *make_logs(
            "tenfold since",
            [*normal_steps, *(count * 10 for count in normal_steps[:4])],
        ),
        *make_logs("one negative", [*normal_steps, -(10**9)]),
        *make_logs("four negative days", [-(10**8)] * 4),
        *make_logs("four frozen days", [4321] * 4),
        *make_logs("one day", [2**63 - 1]),
        *make_logs("undated", normal_steps),
        *(
            ("undated", 1, None, count, None, None, datetime.min)
            for count in (-(2**63), 5000)
        ),
    ]
    healthy_logs = [
        *make_logs("slip", [*normal_steps, -1]),
        *make_logs("only a slip", [0]),
        *make_logs("new", [9000]),
    ]
    logs = (
        [row for row in panel_with_faults[0] if row[0].startswith("honest")]
        + faulty_logs
        + healthy_logs
    )
    tables = make_tables(spark, wearable_logs=logs, municipalities=ONE_MUNICIPALITY)
    flagged = screening.implausible_wearables(spark, tables).where("flagged")
    assert set(sorted_rows(flagged, "device")) == {row[:1] for row in faulty_logs}
