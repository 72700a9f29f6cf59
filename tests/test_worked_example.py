"""Test jobs on a five-municipality dataset with hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from pacegrid.jobs import JOBS
from pacegrid.plans.profiles import AVERAGE_PUSHUPS, AVERAGE_SQUATS, weighted_baseline
from pacegrid.plans.survey import ANSWER_WEIGHTS
from pacegrid.schemas import ACTIVITY_TYPES
from tests.awkward import MIDNIGHT_EPOCH
from tests.support import assert_rows_equal, sorted_rows, make_tables

NORTH = "Piemonte"
SOUTH = "Campania"
VALLEY = "Valle d'Aosta"
ALPS = "Trentino Alto Adige"

MUNICIPALITIES = [
    (1, "Alfa", "TO", NORTH, 100_000, None, Decimal("0.50")),
    (2, "Beta", "TO", NORTH, 50_000, None, Decimal("0.40")),
    (3, "Gamma", "TO", NORTH, 50_000, None, Decimal("0.60")),
    (4, "Delta", "NA", SOUTH, 25_000, None, Decimal("0.80")),
    (5, "Eta", "AO", VALLEY, 10_002, None, Decimal("0.50")),
]
REGION_BY_CITY = {row[0]: row[3] for row in MUNICIPALITIES}

# Rows of (place ID, typology, municipality code, accesses).
VISITS = [
    (1, "fitness_centre", 1, 46.0),
    (2, "fitness_centre", 1, 46.0),
    (3, "swimming_pool", 1, 64.0),
    (4, "stadium", 2, 100.0),
    (5, "ice_rink", 4, 100.0),
    (6, "sport_centre", 5, 22.0),
]

# Steps, squats and push-ups by municipality.
READINGS = {
    1: ([5000, 7000], [40, 30], [20]),
    4: ([4000], [30], [10]),
    5: ([8000], [50], [30]),
}

# Percentages of the four survey answers in 2020 and 2021, by territory.
ANSWERS = {
    NORTH: ((30, 30, 10, 30), (28, 32, 12, 28)),
    SOUTH: ((50, 25, 5, 20), (52, 26, 7, 15)),
    f"{ALPS} / Südtirol": ((15, 30, 15, 40), (12, 28, 20, 40)),
    "Nord-ovest": ((25, 35, 10, 30), (25, 30, 15, 30)),
}


@pytest.fixture(scope="module")
def run(spark):
    reading_groups = [
        (city, activity_type, quantities)
        for city, readings_by_type in READINGS.items()
        for activity_type, quantities in zip(ACTIVITY_TYPES, readings_by_type)
    ]
    tables = make_tables(
        spark,
        municipalities=MUNICIPALITIES,
        region_aliases=[(f"{ALPS} / Südtirol", ALPS)],
        places=[
            (place_id, None, typology, city) for place_id, typology, city, _ in VISITS
        ],
        access_docs=[
            (
                str(place_id),
                MIDNIGHT_EPOCH,
                city,
                place_id,
                typology,
                REGION_BY_CITY[city],
                accesses,
            )
            for place_id, typology, city, accesses in VISITS
        ],
        activity_docs=[
            (
                f"{city}{activity_type}",
                MIDNIGHT_EPOCH,
                city,
                REGION_BY_CITY[city],
                activity_type,
                [("d", x) for x in quantities],
            )
            for city, activity_type, quantities in reading_groups
        ],
        device_logs=[
            (
                "d",
                city,
                None,
                *(
                    quantity if activity_type == column else None
                    for column in ACTIVITY_TYPES
                ),
                datetime.min,
            )
            for city, activity_type, quantities in reading_groups
            for quantity in quantities
        ],
        search_interest=[
            (date(2022, 8, 1), region, interest, None, None)
            for region, interest in ((NORTH, 80), (SOUTH, 100), (VALLEY, 60))
        ],
        survey_rows=[
            (territory, answer, "HSC", year, Decimal(share))
            for territory, yearly_shares in ANSWERS.items()
            for year, shares in zip((2020, 2021), yearly_shares)
            for answer, share in zip(ANSWER_WEIGHTS, shares)
        ],
    )
    return lambda job, *columns: sorted_rows(JOBS[job](spark, tables), *columns)


def test_density_under_both_denominators(run):
    assert_rows_equal(
        run("facility_density", "region", "ratio", "norm_ratio"),
        [(NORTH, 2.0, 0.0), (SOUTH, 4.0, 0.25), (VALLEY, 10.0, 1.0)],
    )
    assert_rows_equal(
        run("facility_density_joined", "region", "ratio", "norm_ratio"),
        [(NORTH, 1.14, 0.0), (SOUTH, 4.0, 2.86 / 8.86), (VALLEY, 10.0, 1.0)],
    )


def test_index_is_the_mean_of_six_scores(run):
    actual = run("regional_index", "region", "index_value", "index_joined", "as_of")
    assert_rows_equal(
        [
            (region, round(value, 6), round(joined, 6), as_of)
            for region, value, joined, as_of in actual
        ],
        [
            (NORTH, 0.666667, 0.666667, 1659312000),
            (SOUTH, 0.263889, 0.276022, 1659312000),
            (VALLEY, 0.5, 0.5, 1659312000),
        ],
    )


def test_index_variants_on_mean_readings(run):
    assert_rows_equal(
        run("indicator_report", "region", "index_value"),
        [(NORTH, 0.46), (SOUTH, 0.26), (VALLEY, 0.67)],
    )
    assert_rows_equal(
        run("zscore_index", "region", "index_value"),
        [(NORTH, -0.08), (SOUTH, -0.45), (VALLEY, 0.53)],
    )


def test_cohort_sizes_round_half_up(run):
    assert_rows_equal(
        run("cohort_sizes", "istat", "steps_cohort", "strength_cohort"),
        [
            (1, 25000, 1950),
            (2, 10000, 780),
            (3, 15000, 1170),
            (4, 10000, 780),
            (5, 2501, 195),
        ],
    )


def test_demand_is_split_by_typology_and_place(run):
    assert_rows_equal(
        run("typology_shares", "istat", "share"),
        [(1, 431 / 729), (1, 298 / 729), (2, 1.0), (4, 1.0), (5, 0.0)],
    )
    assert_rows_equal(
        run("allocate_demand", "place_id", "expected_accesses"),
        enumerate([46, 46, 64, 100, 100, 0], 1),
    )


def test_baseline_is_exact_and_imputes_stddev_when_zero(run):
    assert_rows_equal(
        run("survey_baseline", "territory", "score", "sd", "spread", "imputed"),
        [
            (NORTH, 0.467, 0.019, 0.04, True),
            (SOUTH, 0.3, 0.017, 0.04, False),
            (f"{ALPS} / Südtirol", 0.6135, 0.014, 0.04, False),
            ("Nord-ovest", 0.4915, 0.009, 0.04, False),
        ],
    )


def test_profiles_scale_national_baselines(run):
    assert (weighted_baseline(AVERAGE_PUSHUPS), weighted_baseline(AVERAGE_SQUATS)) == (
        21,
        39,
    )
    assert_rows_equal(
        [(row[0], *row[3:]) for row in run("activity_profiles_load")],
        [
            (NORTH, 4946, 201, 20, 2, 36, 2, 0.40, 0.16, 0.40, 0.16),
            (SOUTH, 3178, 180, 13, 2, 23, 2, 0.26, 0.16, 0.26, 0.16),
            (ALPS, 6498, 148, 26, 2, 48, 2, 0.53, 0.15, 0.53, 0.15),
        ],
    )
