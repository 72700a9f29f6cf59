"""Tests for readers, writers and table storage."""

import json
import os
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pacegrid import Tables, storage
from pacegrid.operators.relational import create_local_df
from pacegrid.plans.survey import read_survey_csv
from pacegrid.schemas import TABLE_SCHEMAS
from pacegrid.sources.day_table import DayPartitionedTable
from pacegrid.sources.files import read_csv, read_json, write_csv
from pacegrid.sources.geojson import read_features, write_features
from pacegrid.sources.journaled_table import JournaledTable
from pacegrid.sources.kafka import to_topic_records
from pacegrid.sources.register import read_delivery
from tests.awkward import polygon, square
from tests.support import assert_rows_equal, data_files, sorted_rows


def test_schema_error_lists_missing_columns(spark, tmp_path):
    incomplete_df = spark.range(1).selectExpr("id AS place_id", "'x' AS typology")
    incomplete_df.write.parquet(str(tmp_path / "places.parquet"))
    with pytest.raises(ValueError, match="place_name, istat"):
        Tables(spark, tmp_path)["places"]
    with pytest.raises(ValueError, match="place_name, istat"):
        Tables(spark, places=incomplete_df)


def test_dataframe_overrides_stored_table(spark, awkward_tables):
    override_df = spark.sql(
        "SELECT 7 istat, 'x' typology, NULL place_name, 1 place_id, 0 extra"
    )
    tables = Tables(spark, awkward_tables).replace(places=override_df)
    assert tables["places"].dtypes == Tables(spark, awkward_tables)["places"].dtypes
    assert sorted_rows(tables["places"]) == [(1, None, "x", 7)]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = storage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert storage.get_checkpoint_dir(spark).removeprefix("file:") in file


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [
        "a,b",
        'say "hi"',
        " outer ",
        "two\nlines",
        "cr\r\nlf",
        "a\\b\\",
        "#no",
        "",
        "NA",
    ]
    rows = [(name, "né, l'è", "HSC", 2021, None) for name in names]
    rows += [("x", "y", "other", 2020, Decimal("-0.5"))] * 2
    path = str(tmp_path / "export")
    schema = TABLE_SCHEMAS["survey_rows"]
    write_csv(create_local_df(spark, rows, schema), path)
    assert_rows_equal(sorted_rows(read_csv(spark, path, schema)), rows)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    first_csv, second_csv, incomplete_csv = (
        tmp_path / name for name in ("a.csv", "b.csv", "c.csv")
    )
    lines = [
        "Value,Flag,TIME,MISURA_AVQ,Tipo dato,Territorio",
        '1.5,,2020,HSC,"a, b",T',
        "",
    ]
    first_csv.write_text("\n".join(lines), newline="\r\n")
    second_csv.write_text(
        "Territorio,Tipo dato,MISURA_AVQ,TIME,Value\nU,c,THV,2021,\n", "utf-8-sig"
    )
    incomplete_csv.write_text("Territorio,MISURA_AVQ,TIME,Value\nU,THV,2021,1\n")
    assert sorted_rows(read_survey_csv(spark, str(first_csv), str(second_csv))) == [
        ("T", "a, b", "HSC", 2020, Decimal("1.5")),
        ("U", "c", "THV", 2021, None),
    ]
    with pytest.raises(ValueError, match="Tipo dato"):
        read_survey_csv(spark, str(incomplete_csv))


def test_reads_json_arrays_and_json_lines(spark, tmp_path):
    document = {"doc_id": "a", "activity": [{"device": "d", "quantity": 3}]}
    (tmp_path / "array.json").write_text(json.dumps([document] * 2, indent=1))
    (tmp_path / "lines.json").write_text(json.dumps(document))
    schema = TABLE_SCHEMAS["activity_docs"]
    array_df = read_json(spark, str(tmp_path / "array.json"), schema)
    lines_df = spark.read.json(str(tmp_path / "lines.json"), schema)
    lines_df = Tables(spark, activity_docs=lines_df)["activity_docs"]
    assert (
        sorted_rows(array_df.union(lines_df), *document)
        == [tuple(document.values())] * 3
    )


def test_delivery_file_id_comes_from_path_not_mtime(spark, tmp_path):
    names = [
        "geo/10.json",
        "cities/9.json",
        "cities/readme.txt",
        "kind=geo/file_id=2/part-0.txt",
    ]
    for index, name in enumerate(names):
        path = tmp_path / "2024" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f'[\n"è{index}"]', "utf-8")
        os.utime(path, (index + 1, index + 1))
    assert_rows_equal(
        sorted_rows(read_delivery(spark, tmp_path / "2024")),
        [(10, "geo", '[\n"è0"]'), (9, "cities", '[\n"è1"]'), (2, "geo", '[\n"è3"]')],
    )
    (tmp_path / "2024" / "geo" / "latest.json").write_text("[]")
    with pytest.raises(Exception, match="No delivery number"):
        read_delivery(spark, tmp_path / "2024").collect()


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    table_path = str(tmp_path / "table")
    spark.range(3).write.parquet(table_path)
    with pytest.raises(Exception, match="made-up failure"):
        storage.overwrite_table(
            spark.range(9).filter("id < 8 or raise_error('made-up failure')"),
            table_path,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["table"]
    assert spark.read.parquet(table_path).count() == 3
    assert storage.overwrite_table(spark.range(5), table_path).count() == 5
    # Only data written by this run is deleted; the original table is kept as a backup.
    assert storage.overwrite_table(spark.range(7), table_path).count() == 7
    (backup_path,) = tmp_path.glob("_*/*/table")
    assert spark.read.parquet(str(backup_path)).count() == 3


def test_only_intermediate_tables_can_be_released(spark, awkward_tables):
    intermediate_df = storage.materialize(spark.range(1, numPartitions=1))
    (file,) = intermediate_df.inputFiles()
    storage.release(intermediate_df)
    assert not storage.exists(spark, file)
    outer_scope_df = storage.materialize(spark.range(2))
    with storage.releasing_steps(spark):
        (file,) = storage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert not storage.exists(spark, file) and outer_scope_df.count() == 2
    with pytest.raises(KeyError):
        storage.release(Tables(spark, awkward_tables)["places"])


def test_journal_is_compacted_and_replays_are_ignored(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("day", "k").agg(F.sum("n").alias("n"))

    schema = create_local_df(spark, [], "day date, k int, n bigint").schema
    table = JournaledTable(spark, str(tmp_path), schema, ["day", "k"], sum_by_key)
    rng = random.Random(0)
    expected = Counter()
    hot_day = date(2022, 8, 1)
    for batch_id in range(6):
        days = [hot_day] * 12 + [None, date(2000 + batch_id, 1, 1)]
        keys = [(day, rng.randrange(30)) for day in days]
        expected.update(keys)
        for _ in range(2):
            table.apply(
                create_local_df(spark, [(*key, 1) for key in keys], schema), batch_id
            )
    assert_rows_equal(
        sorted_rows(table.read()), [(*key, count) for key, count in expected.items()]
    )
    assert table.read([None]).agg(F.sum("n")).first()[0] == 6
    partitions = sorted(
        (path.parent.name[:8], path.name) for path in tmp_path.glob("day=*/batch=*")
    )
    assert partitions == [
        ("day=2022", "batch=6"),
        ("day=__HI", "batch=4"),
        ("day=__HI", "batch=6"),
    ]


def test_geojson_output_is_split_into_valid_feature_collections(spark, tmp_path):
    rows = [
        (n, None if n % 2 else 'Val "d\'Oro"', polygon(square(n / 7, 0.1)))
        for n in range(40)
    ]
    df = create_local_df(spark, rows, "id bigint, name string, shape string")
    write_features(df, "shape", str(tmp_path / "out"), file_bytes=1000)
    files = [json.loads(path.read_text()) for path in (tmp_path / "out").glob("part-*")]
    assert len(files) > 3 and {file["type"] for file in files} == {"FeatureCollection"}
    actual = sorted_rows(
        read_features(spark, str(tmp_path / "out"), "id bigint, name string")
    )
    assert {row[:2]: json.loads(row[2]) for row in actual} == {
        row[:2]: json.loads(row[2]) for row in rows
    }


def test_day_table_overwrites_or_clears_only_listed_partitions(spark, tmp_path):
    day1, day2, day3 = (date(2022, 8, day) for day in (1, 2, 3))
    table = DayPartitionedTable(spark, str(tmp_path / "table"), "day date, v int")
    assert table.read().count() == 0 and table.latest_day() is None
    table.write(
        create_local_df(
            spark, [(day1, 1), (day2, 2), (day3, 3), (None, 4)], table.schema
        )
    )
    original_files = data_files(tmp_path / "table" / f"day={day1}")

    table.write(
        create_local_df(spark, [(day2, 20), (None, 40)], table.schema),
        [day2, day3, None],
    )
    assert_rows_equal(sorted_rows(table.read()), [(day1, 1), (day2, 20), (None, 40)])
    assert data_files(tmp_path / "table" / f"day={day1}") == original_files
    assert table.latest_day() == day2
    assert len(table.read([day2, date(2030, 1, 1)]).inputFiles()) == 1


def test_converts_kafka_records_to_topic_records(spark):
    records = spark.range(1).select(
        F.lit("facilities").alias("topic"),
        F.lit(3).alias("partition"),
        F.col("id").alias("offset"),
        F.timestamp_millis(F.lit(1659312000500)).alias("timestamp"),
        F.lit("ì".encode()).alias("value"),
    )
    timestamp = datetime(2022, 8, 1, microsecond=500_000)
    assert sorted_rows(to_topic_records(records)) == [
        ("facilities", 3, 0, timestamp, "ì")
    ]
