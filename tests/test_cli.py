"""Tests for the command-line interface."""

from pacegrid.cli import build_parser, main
from pacegrid.jobs import JOBS
from tests.support import assert_matches_sql_definition, sorted_rows


def test_every_job_has_a_subcommand():
    parser = build_parser()
    assert [parser.parse_args([name, "tables"]).job for name in JOBS] == list(JOBS)


def test_option_without_default_is_parsed_as_string():
    options = build_parser().parse_args(
        ["explode_readings", "tables", "--activity-type", "steps"]
    )
    assert options.activity_type == "steps"


def test_options_are_passed_to_job(spark, awkward_tables, tmp_path):
    save_path = str(tmp_path / "plan")
    days = ["2022-08-30", "2022-08-31"]
    main(
        [
            "demand_calendar",
            str(awkward_tables),
            "--between",
            *days,
            "--save",
            save_path,
        ]
    )
    assert {
        str(day) for (day,) in sorted_rows(spark.read.parquet(save_path), "day")
    } == set(days)


def test_max_bytes_limits_micro_batch_size(spark, awkward_tables, tmp_path):
    save_path = str(tmp_path / "result")
    options = ["--output", str(tmp_path), "--max-bytes", "1", "--save", save_path]
    main(["message_quarantine", str(awkward_tables), *options])
    assert len(list(tmp_path.glob("**/checkpoint/commits/[0-9]"))) == 2
    assert_matches_sql_definition(
        spark.read.parquet(save_path), awkward_tables, "message_quarantine"
    )


def test_raw_input_replaces_source_table(spark, tmp_path, capsys):
    (tmp_path / "provinces").mkdir()
    (tmp_path / "provinces" / "1.json").write_text(
        '[{"sigla": "NA", "provincia": "Nave"}]'
    )
    main(
        [
            "province_load",
            str(tmp_path / "no tables"),
            "--register-folder",
            str(tmp_path),
        ]
    )
    assert "Nave" in capsys.readouterr().out
