"""Test the output that batch jobs write, including on reruns."""

import csv
import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pacegrid import Tables
from pacegrid.jobs import JOBS
from pacegrid.plans import places
from pacegrid.plans.activity import activity_scores
from pacegrid.plans.daily import (
    daily_index,
    daily_results_table,
    compute_daily_index,
    index_lookup,
)
from pacegrid.plans.dashboard import regional_dashboard, read_dashboard
from pacegrid.plans.index import regional_index, result_document
from pacegrid.plans.register import (
    register_folder_load,
    register_scan,
    sporty_share_update,
)
from pacegrid.plans.reports import regional_means_export
from pacegrid.plans.survey import survey_scores
from pacegrid.streaming.corrections import daily_totals_refresh, daily_totals_table
from tests import awkward
from tests.awkward import SECONDS_PER_DAY, FIRST_DAY, MIDNIGHT_EPOCH, access_message
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    data_files,
    run_sql_definition,
    sorted_rows,
    make_tables,
)


def glob_names(directory, pattern):
    return sorted(path.name for path in directory.glob(pattern))


def without_last_day(spark, input_dir) -> Tables:
    tables = Tables(spark, input_dir)
    earlier_df = tables["access_docs"].filter(
        F.col("epoch_s") < MIDNIGHT_EPOCH + 9 * SECONDS_PER_DAY
    )
    return tables.replace(access_docs=earlier_df)


def test_index_overwrites_only_its_as_of_partition(spark, awkward_tables, tmp_path):
    earlier_rows = sorted_rows(
        regional_index(spark, without_last_day(spark, awkward_tables), tmp_path)
    )
    regional_index(spark, awkward_tables, tmp_path)
    latest_df = regional_index(spark, awkward_tables, tmp_path)
    assert glob_names(tmp_path, "regional_index/as_of=*") == [
        "as_of=1660003200",
        "as_of=1660089600",
    ]
    stored_df = spark.read.parquet(str(tmp_path / "regional_index"))
    assert_rows_equal(
        sorted_rows(stored_df, *latest_df.columns),
        earlier_rows + sorted_rows(latest_df),
    )
    totals = sorted_rows(
        run_sql_definition(awkward_tables, "activity_scores"), "region", "total_steps"
    )
    assert set(sorted_rows(stored_df, "region", "total_steps")) <= set(totals)


def test_writes_one_result_document_per_timestamp(
    spark, awkward_tables, empty_tables, tmp_path
):
    for source in (
        empty_tables,
        without_last_day(spark, awkward_tables),
        *[awkward_tables] * 2,
    ):
        result_document(spark, source, tmp_path)
    assert glob_names(tmp_path, "results/*") == ["day=2022-08-09", "day=2022-08-10"]
    (file,) = tmp_path.glob("results/day=2022-08-10/as_of=*/part-*")
    index_rows = sorted(
        sorted_rows(
            run_sql_definition(awkward_tables, "regional_index"),
            "region",
            "index_value",
        )
    )
    entries = [{region: pytest.approx(value)} for region, value in index_rows]
    assert json.loads(file.read_text("utf-8")) == {
        "timestamp": 1660089600,
        "result": entries,
    }


def test_daily_rerun_and_lookup_touch_only_requested_partitions(
    spark, awkward_tables, tmp_path
):
    stored_rows = sorted_rows(daily_index(spark, awkward_tables, tmp_path))
    first_day_range = FIRST_DAY, FIRST_DAY

    all_regions_df = index_lookup(spark, {}, tmp_path, first_day_range)
    assert all(f"day={FIRST_DAY}" in file for file in all_regions_df.inputFiles())
    region_rows = sorted_rows(
        index_lookup(spark, {}, tmp_path, first_day_range, ["Lago"])
    )
    assert (
        region_rows
        == [row for row in sorted_rows(all_regions_df) if row[1] == "Lago"]
        != []
    )

    other_partition = tmp_path / "daily_index" / "day=2022-08-04"
    files_before = data_files(other_partition)
    tables = Tables(spark, awkward_tables)
    daily_index(
        spark,
        tables.replace(places=tables["places"].limit(0)),
        tmp_path,
        first_day_range,
    )
    remaining_rows = sorted_rows(daily_results_table(spark, str(tmp_path)).read())
    assert remaining_rows == [row for row in stored_rows if row[0] != FIRST_DAY] != []
    assert data_files(other_partition) == files_before


def test_scans_prune_nested_columns_and_push_down_date_filters(
    spark, sample_tables, capsys
):
    activity_scores(spark, sample_tables).explain("formatted")
    assert "activity:array<struct<quantity:bigint>>" in capsys.readouterr().out
    compute_daily_index(Tables(spark, sample_tables), [FIRST_DAY]).explain("formatted")
    assert capsys.readouterr().out.count("GreaterThanOrEqual(epoch_s,1.659312E9)") == 2


def test_means_export_writes_plain_csv_and_overwrites(
    spark, awkward_tables, sample_tables, tmp_path
):
    regional_means_export(spark, sample_tables, tmp_path)
    means = sorted_rows(regional_means_export(spark, awkward_tables, tmp_path))
    exported_rows = [
        (row["region"], file.parent.name, float(row[file.parent.name]))
        for file in tmp_path.glob("regional_means/*/part-*")
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    ]
    assert_rows_equal(exported_rows, means)


@pytest.mark.parametrize(
    ("job", "table", "report", "findings"),
    [
        (
            "province_load",
            "provinces.parquet",
            "rejected_files_and_footers_in_provinces",
            2,
        ),
        (
            "municipality_load",
            "municipalities.parquet",
            "rejected_files_and_footers_in_cities",
            6,
        ),
        ("places_load", "places.parquet", "unusable_boundaries", 11),
        ("activity_profiles_load", "activity_profiles", "unknown_answers", 1),
    ],
)
def test_load_is_idempotent_and_writes_quality_report(
    spark, awkward_tables, tmp_path, job, table, report, findings
):
    row_count = JOBS[job](spark, awkward_tables, tmp_path).count()
    JOBS[job](spark, awkward_tables, tmp_path)
    assert spark.read.parquet(str(tmp_path / table)).count() == row_count
    assert spark.read.parquet(str(tmp_path / "reports" / report)).count() == findings


def test_unknown_answers_are_logged_or_raise_in_strict_mode(
    spark, awkward_tables, caplog
):
    survey_scores(spark, awkward_tables)
    assert "non indicato" in caplog.text
    with pytest.raises(ValueError, match="non indicato"):
        survey_scores(spark, awkward_tables, strict=True)
    assert survey_scores(spark, awkward_tables, years=[2020], strict=True).count()


def test_unreadable_files_are_quarantined_unchanged(spark, awkward_tables, tmp_path):
    unreadable_df = register_scan(spark, awkward_tables, tmp_path).filter(
        "NOT readable"
    )
    expected_df = Tables(spark, awkward_tables)["register_files"].join(
        unreadable_df, "file_id", "left_semi"
    )
    assert (
        sorted_rows(spark.read.parquet(str(tmp_path / "quarantined_files")))
        == sorted_rows(expected_df)
        != []
    )


def test_share_update_is_idempotent_and_preserves_other_columns(
    spark, awkward_tables, tmp_path
):
    tables = Tables(spark, awkward_tables)
    sporty_share_update(spark, tables, tmp_path / "once")
    updated_df = Tables(spark, tmp_path / "once")["municipalities"]
    sporty_share_update(
        spark, tables.replace(municipalities=updated_df), tmp_path / "twice"
    )
    assert sorted_rows(
        Tables(spark, tmp_path / "twice")["municipalities"]
    ) == sorted_rows(updated_df)
    assert sorted_rows(updated_df.drop("sporty_pop")) == sorted_rows(
        tables["municipalities"].drop("sporty_pop")
    )


def test_load_refuses_to_overwrite_its_input(spark, awkward_tables):
    with pytest.raises(ValueError, match="input tables"):
        sporty_share_update(spark, awkward_tables, f"file:{awkward_tables}/")


def test_register_rebuild_resumes_after_failure(
    spark, awkward_tables, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(places, "mapped_facilities", fail)
        places.density_from_raw_files(spark, awkward_tables, tmp_path)
    staged_files = data_files(tmp_path / "staging")
    assert staged_files and not glob_names(tmp_path, "*.parquet")

    result_df = places.density_from_raw_files(spark, awkward_tables, tmp_path)
    assert_matches_sql_definition(result_df, awkward_tables, "density_from_raw_files")
    assert staged_files < data_files(tmp_path / "staging")
    assert len(glob_names(tmp_path, "*.parquet")) == 3


def test_register_validation_error_lists_violations(spark, awkward_tables):
    tables = Tables(spark, awkward_tables)
    provinces_df = tables["municipalities"].filter(F.col("province") == "NA")
    with pytest.raises(
        ValueError, match="without municipality, such as 30; repeated province"
    ):
        places.validate_register(
            provinces_df, tables["municipalities"], tables["places"]
        )


def test_totals_refresh_applies_changes_exactly_once(spark, awkward_tables, tmp_path):
    def read_totals():
        stored_df = daily_totals_table(spark, str(tmp_path)).read()
        return {
            row[:3]: row[3]
            for row in sorted_rows(stored_df, "city_code", "day", "feed", "total")
        }

    tables = Tables(spark, awkward_tables)
    tables_without_messages = tables.replace(
        topic_records=tables["topic_records"].limit(0)
    )
    assert daily_totals_refresh(spark, tables_without_messages, tmp_path).isEmpty()
    totals_before = read_totals()
    files_before = data_files(tmp_path)

    changes = sorted_rows(daily_totals_refresh(spark, tables, tmp_path))
    assert (
        read_totals()
        == totals_before | {row[:3]: row[5] for row in changes}
        != totals_before
    )
    new_files = [str(tmp_path / file) for file in data_files(tmp_path) - files_before]
    written_days = set(sorted_rows(spark.read.parquet(*new_files), "own_day"))
    assert (
        written_days == {row[1:2] for row in changes}
        and (date(2022, 8, 9),) not in written_days
    )
    assert daily_totals_refresh(spark, tables, tmp_path).isEmpty()


def test_totals_refresh_reports_no_floating_point_noise(spark):
    stored_docs = [
        (str(n), MIDNIGHT_EPOCH, n % 30, n, None, None, n * 37 % 1000 / 10)
        for n in range(3000)
    ]
    redelivered = [
        access_message(city, MIDNIGHT_EPOCH, n, accesses)
        for _, _, city, n, *_, accesses in stored_docs
    ]
    payloads = [access_message(city=77), *redelivered[::7]]
    records = [
        ("facilities", 0, n, datetime.min, payload)
        for n, payload in enumerate(payloads)
    ]
    changes_df = daily_totals_refresh(
        spark, make_tables(spark, access_docs=stored_docs, topic_records=records)
    )
    assert sorted_rows(changes_df) == [(77, FIRST_DAY, "accesses", "insert", None, 3.0)]


def test_dashboard_prunes_partitions_and_survives_failed_rerun(
    spark, awkward_tables, tmp_path
):
    stored_rows = sorted_rows(regional_dashboard(spark, awkward_tables, tmp_path))
    first_day_range = FIRST_DAY, FIRST_DAY
    filtered_df = regional_dashboard(
        spark, awkward_tables, tmp_path, first_day_range, ["Lago"]
    )
    assert all(f"day={FIRST_DAY}" in file for file in filtered_df.inputFiles())
    assert (
        sorted_rows(filtered_df)
        == [row for row in stored_rows if row[:2] == (FIRST_DAY, "Lago")]
        != []
    )

    tables = Tables(spark, awkward_tables)
    failing_df = tables["search_interest"].withColumn(
        "sport", F.raise_error("made-up failure")
    )
    for date_range in (None, first_day_range):
        with pytest.raises(Exception, match="made-up failure"):
            regional_dashboard(
                spark, tables.replace(search_interest=failing_df), tmp_path, date_range
            )
    assert sorted_rows(read_dashboard(spark, tmp_path)) == stored_rows


def test_incremental_register_load_matches_full_load(spark, awkward_tables, tmp_path):
    files = awkward.tables()["register_files"]
    landing_dir = tmp_path / "delivery"
    aliases = {"region_aliases": Tables(spark, awkward_tables)["region_aliases"]}
    for batch in (files[::-2], files[-2::-2]):
        for file_id, kind, body in batch:
            (landing_dir / kind).mkdir(parents=True, exist_ok=True)
            (landing_dir / kind / f"{file_id}.json").write_text(body, "utf-8")
        loaded_df = register_folder_load(spark, aliases, tmp_path / "out", landing_dir)
    assert_matches_sql_definition(loaded_df, awkward_tables, "register_folder_load")
