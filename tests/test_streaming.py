"""Test stream restarts, crash recovery, late data, redelivery and producer round trips."""

import json
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pacegrid import Tables
from pacegrid.jobs import JOBS
from pacegrid.sources import journaled_table
from pacegrid.streaming.consumer import Consumer
from pacegrid.streaming.ingest import (
    consumption_report,
    ingest_accesses,
    stream_daily_index,
)
from pacegrid.streaming.live import message_quarantine, stream_activity_means
from pacegrid.streaming.messages import FACILITIES, decode_records
from pacegrid.streaming.producer import (
    publish_access_messages,
    publish_activity_messages,
)
from pacegrid.streaming.runner import StreamConfig
from tests import awkward
from tests.awkward import (
    SECONDS_PER_DAY,
    MIDNIGHT_EPOCH,
    access_message,
    activity_message,
)
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    data_files,
    run_sql_definition,
    sorted_rows,
    start_concurrent_runs,
    make_tables,
    write_rows,
    write_tables,
)


def make_topic_records(topic, *payloads, offset=1000, year=2023):
    timestamp = datetime(year, 1, 1)
    return [
        (topic, 0, n, timestamp, payload) for n, payload in enumerate(payloads, offset)
    ]


def append_log_file(input_dir, name, rows):
    """Add a file to the topic log atomically, since a running stream may be watching it."""
    write_rows(input_dir / f"_{name}", "topic_records", rows)
    (input_dir / f"_{name}").rename(
        input_dir / "topic_records.parquet" / f"{name}.parquet"
    )


@pytest.fixture(scope="class")
def interrupted(request, spark, awkward_tables, tmp_path_factory):
    """Provide each job's stopped, resumed and replayed results. Jobs share one output directory."""
    output_dir = tmp_path_factory.mktemp("streams")

    def run_job(name, folder):
        stopped = JOBS[name](
            spark, awkward_tables, output_dir, StreamConfig(batches=2, stop_after=1)
        ).toArrow()
        resumed = JOBS[name](
            spark, awkward_tables, output_dir, StreamConfig(batches=2)
        ).toArrow()
        # Simulate a crash after the last batch is processed but before its checkpoint commit.
        for commit_file in ("1", ".1.crc"):
            (
                output_dir
                / folder
                / "progress"
                / "checkpoint"
                / "commits"
                / commit_file
            ).unlink()
        return stopped, resumed, JOBS[name](spark, awkward_tables, output_dir).toArrow()

    yield from start_concurrent_runs(request, run_job)


class TestInterruptedStreams:
    @pytest.mark.parametrize(
        ("name", "folder"),
        [
            ("stream_daily_index", "daily_index_consumer"),
            ("topics_to_index", "index_consumer"),
            ("ingest_activities", "activities_consumer"),
            ("ingest_accesses", "facilities_consumer"),
            ("message_quarantine", "quarantine"),
            ("stream_access_totals", "access_totals"),
            ("stream_activity_means", "activity_means"),
            ("stream_city_day_join", "city_days"),
            ("stream_enriched_accesses", "enriched_accesses"),
            ("stream_topic_traffic", "traffic"),
            ("stream_device_totals", "device_totals"),
        ],
    )
    def test_result_matches_uninterrupted_run(
        self, interrupted, awkward_tables, name, folder
    ):
        stopped, resumed, replayed = interrupted(name=name, folder=folder)
        assert sorted_rows(stopped) != sorted_rows(resumed)
        assert_matches_sql_definition(resumed, awkward_tables, name)
        assert_rows_equal(sorted_rows(replayed), sorted_rows(resumed))


def test_consumer_reads_each_record_once_across_restarts(
    spark, awkward_tables, tmp_path
):
    consumer = Consumer(Tables(spark, awkward_tables), str(tmp_path), from_stored=False)
    consumer.run(StreamConfig(batches=2, stop_after=1))
    first_batch_files = data_files(tmp_path / "inbox")
    consumer.run(StreamConfig(batches=2))
    assert set() < first_batch_files < data_files(tmp_path / "inbox")

    final_files = data_files(tmp_path)
    consumer.run(StreamConfig())
    assert data_files(tmp_path) == final_files
    assert_matches_sql_definition(
        consumption_report(consumer), awkward_tables, "consumer_restart"
    )
    assert_matches_sql_definition(
        consumer.rejected(), awkward_tables, "message_quarantine"
    )


def test_consumer_recovers_from_crash_before_commit(
    spark, awkward_tables, tmp_path, monkeypatch
):
    original_install = journaled_table.install

    def crash_in_first_batch(session, staged_path, marker_path):
        if marker_path.endswith("/1"):
            raise OSError("made-up crash")
        original_install(session, staged_path, marker_path)

    input_paths = sorted(awkward_tables.rglob("*"))
    tables = Tables(spark, awkward_tables)
    consumer = Consumer(tables, str(tmp_path / "facilities_consumer"), [FACILITIES])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(journaled_table, "install", crash_in_first_batch)
        consumer.run(StreamConfig())
    assert sorted_rows(consumer.merged_tables()["access_docs"]) == sorted_rows(
        tables["access_docs"]
    )
    recovered_df = ingest_accesses(spark, awkward_tables, tmp_path)
    assert_matches_sql_definition(recovered_df, awkward_tables, "ingest_accesses")
    assert sorted(awkward_tables.rglob("*")) == input_paths


def test_out_of_order_message_updates_only_header_fields(spark, tmp_path):
    # A timestamp in milliseconds is also valid; its document has a null day.
    epochs = MIDNIGHT_EPOCH, 2e12
    newer_records = make_topic_records(
        "facilities", *(access_message(epoch=epoch, accesses=22.0) for epoch in epochs)
    )
    input_dir = write_tables(tmp_path / "in", {"topic_records": newer_records})
    ingest_accesses(spark, input_dir, tmp_path / "out")
    older_payloads = (
        access_message(epoch=epoch, accesses=10.0, typology=None) for epoch in epochs
    )
    append_log_file(
        input_dir,
        "late",
        make_topic_records("facilities", *older_payloads, offset=0, year=2022),
    )
    documents_df = ingest_accesses(spark, input_dir, tmp_path / "out")
    assert sorted_rows(documents_df, "doc_id", "day", "typology", "accesses") == [
        ("1_2_1659312000.0_facilities", date(2022, 8, 1), None, 22.0),
        ("1_2_2000000000000.0_facilities", None, None, 22.0),
    ]


def test_late_correction_rewrites_one_index_partition_and_no_documents(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", awkward.tables())
    output_dir = tmp_path / "out"
    rows_before = sorted_rows(
        stream_daily_index(spark, input_dir, output_dir, StreamConfig(batches=2))
    )
    files_before = data_files(output_dir)
    correction = access_message(
        epoch=MIDNIGHT_EPOCH + 3 * SECONDS_PER_DAY, accesses=5000.0
    )
    append_log_file(input_dir, "late", make_topic_records("facilities", correction))

    corrected_df = stream_daily_index(spark, input_dir, output_dir)
    assert_matches_sql_definition(corrected_df, input_dir, "stream_daily_index")
    assert {row[0] for row in set(sorted_rows(corrected_df)) - set(rows_before)} == {
        date(2022, 8, 4)
    }
    rewritten_partitions = {
        file.rpartition("/")[0] for file in files_before - data_files(output_dir)
    }
    assert rewritten_partitions == {"daily_index_consumer/daily_index/day=2022-08-04"}


def test_batch_job_does_not_modify_streaming_index(spark, awkward_tables, tmp_path):
    stream_daily_index(spark, awkward_tables, tmp_path)
    JOBS["daily_index"](spark, awkward_tables, tmp_path)
    rerun_df = stream_daily_index(spark, awkward_tables, tmp_path)
    assert_matches_sql_definition(rerun_df, awkward_tables, "stream_daily_index")


def test_one_correction_writes_one_document(spark, tmp_path):
    stored_docs = [(str(n), MIDNIGHT_EPOCH, 1, n, None, None, 1.0) for n in range(1000)]
    input_dir = write_tables(tmp_path / "in", {"access_docs": stored_docs})
    ingest_accesses(spark, input_dir, tmp_path)
    collection_dir = tmp_path / "facilities_consumer" / "facilities"
    files_before = data_files(collection_dir)
    append_log_file(
        input_dir,
        "late",
        make_topic_records("facilities", access_message(accesses=8.0)),
    )
    assert sorted_rows(
        ingest_accesses(spark, input_dir, tmp_path).agg(F.sum("accesses"))
    ) == [(1007.0,)]
    (new_file,) = data_files(collection_dir) ^ files_before
    assert spark.read.parquet(str(collection_dir / new_file)).count() == 1


def test_outlier_dates_are_retained_without_a_partition_per_day(spark, tmp_path):
    records = make_topic_records(
        "facilities",
        *(access_message(epoch=float(n * SECONDS_PER_DAY)) for n in range(500)),
    )
    input_dir = write_tables(tmp_path / "in", {"topic_records": records})
    for name in ("ingest_accesses", "stream_access_totals", "stream_enriched_accesses"):
        assert (
            JOBS[name](spark, input_dir, tmp_path / "out")
            .select("day")
            .distinct()
            .count()
            == 500
        )
    assert len(list((tmp_path / "out").rglob("day=*"))) == 4


def test_stream_started_on_one_file_resumes_live_in_bounded_batches(spark, tmp_path):
    records = awkward.tables()["topic_records"]
    input_dir = write_tables(
        tmp_path / "in", awkward.tables() | {"topic_records": records[:1]}
    )
    JOBS["live_consumer"](spark, input_dir, tmp_path, StreamConfig(batches=2))
    consumer = Consumer(Tables(spark, input_dir), str(tmp_path / "live_consumer"))

    def append_and_verify(query):
        query.processAllAvailable()
        append_log_file(input_dir, "second", records[1::2])
        append_log_file(input_dir, "third", records[2::2])
        while (
            sum(batch["numInputRows"] for batch in query.recentProgress)
            < len(records) - 1
        ):
            assert not query.awaitTermination(0.1)
        batch_sizes = [
            batch["numInputRows"]
            for batch in query.recentProgress
            if batch["numInputRows"]
        ]
        assert sorted(batch_sizes) == [len(records[2::2]), len(records[1::2])]
        assert_matches_sql_definition(
            consumer.merged_tables()["access_docs"], input_dir, "merged_access_docs"
        )

    config = StreamConfig(
        every="50 milliseconds", max_bytes=1, keep_on=append_and_verify
    )
    assert_matches_sql_definition(
        JOBS["live_consumer"](spark, input_dir, tmp_path, config),
        input_dir,
        "live_consumer",
    )


@pytest.fixture(scope="class")
def after_overflow(request, spark, tmp_path_factory):
    """Provide each job's result after a message whose sum overflows int64, then its correction."""

    def run_job(name, **_):
        work_dir = tmp_path_factory.mktemp("overflow")
        overflow_records = make_topic_records(
            "activities", activity_message(quantities=[2**63 - 1, 1])
        )
        search_rows = [(date(2022, 8, 1), "Monti", 1, 1, 1)]
        input_dir = write_tables(
            work_dir / "in",
            {"topic_records": overflow_records, "search_interest": search_rows},
        )
        options = {"output": work_dir} if name.startswith(("stream", "ingest")) else {}
        JOBS[name](spark, input_dir, **options).collect()
        append_log_file(
            input_dir,
            "fix",
            make_topic_records(
                "activities", activity_message(quantities=[7]), offset=2000
            ),
        )
        return JOBS[name](spark, input_dir, **options).toArrow()

    yield from start_concurrent_runs(request, run_job)


class TestOverflowingList:
    @pytest.mark.parametrize(
        ("name", "column", "expected"),
        [
            ("stream_activity_means", "total_quantity", (7,)),
            ("stream_city_day_join", "total_steps", (7,)),
            ("stream_daily_index", "total_steps", ()),
            ("ingest_activities", "total_quantity", (7,)),
            ("city_time_upsert", "total_quantity", (7,)),
            ("correction_history", "old_total", (2.0**63,)),
            ("daily_totals_refresh", "new_total", (7.0,)),
        ],
    )
    def test_overflow_does_not_fail_job(self, after_overflow, name, column, expected):
        result = after_overflow(name=name, column=column, expected=expected)
        assert tuple(result[column].to_pylist()) == expected


def test_correcting_extreme_value_restores_total_precision(spark, tmp_path):
    accesses_by_place = {2: 1e300, 3: 0.1, 4: 0.2}
    records = make_topic_records(
        "facilities",
        *(access_message(place=n, accesses=x) for n, x in accesses_by_place.items()),
    )
    input_dir = write_tables(tmp_path / "in", {"topic_records": records})
    assert JOBS["stream_access_totals"](spark, input_dir, tmp_path).first()[3:] == (
        3,
        1e300,
    )
    append_log_file(
        input_dir,
        "fix",
        make_topic_records("facilities", access_message(accesses=1.0), offset=2000),
    )
    assert JOBS["stream_access_totals"](spark, input_dir, tmp_path).first()[3:] == (
        3,
        1.3,
    )


def test_correction_that_empties_a_day_removes_its_rows(spark, tmp_path):
    records = make_topic_records("activities", activity_message())
    input_dir = write_tables(tmp_path / "in", {"topic_records": records})
    assert stream_activity_means(spark, input_dir, tmp_path / "out").count() == 1
    append_log_file(
        input_dir,
        "late",
        make_topic_records("activities", activity_message(quantities=[]), offset=2000),
    )
    assert stream_activity_means(spark, input_dir, tmp_path / "out").count() == 0


def test_failed_write_stops_stream(spark, awkward_tables, tmp_path):
    (tmp_path / "quarantine").mkdir()
    (tmp_path / "quarantine" / "current").write_text("a file where the table should be")
    with pytest.raises(StreamingQueryException):
        message_quarantine(spark, awkward_tables, tmp_path)


def test_activity_messages_deserialize_to_source_readings(
    spark, awkward_tables, tmp_path
):
    region_by_city = {row[0]: row[3] for row in awkward.MUNICIPALITIES}
    readings_by_key = defaultdict(list)
    expected_unpublished = []
    for reading in sorted_rows(
        run_sql_definition(awkward_tables, "union_device_feeds")
    ):
        device, city, day, activity_type, quantity = reading
        if day and city in region_by_city:
            readings_by_key[city, day, activity_type].append((device, quantity))
        else:
            expected_unpublished.append(reading)

    published_df = publish_activity_messages(spark, awkward_tables, tmp_path)
    assert published_df.count() == len(readings_by_key)
    for (
        key,
        city,
        day,
        activity_type,
        region,
        reading_count,
        total,
        payload,
    ) in sorted_rows(published_df):
        expected = sorted(readings_by_key[city, day, activity_type])
        epoch = float((day - date(1970, 1, 1)).days * SECONDS_PER_DAY)
        assert (key, region) == (
            f"{city}_{activity_type}_{epoch}_activities",
            region_by_city[city],
        )
        assert (reading_count, total) == (
            len(expected),
            sum(quantity for _, quantity in expected),
        )
        assert {"region": None} | json.loads(payload) == {
            "timestamp": epoch,
            "city_code": city,
            "region": region,
            "type": activity_type,
            "activity": [
                {"device": name, "quantity": quantity} for name, quantity in expected
            ],
        }
    outbox_df = spark.read.parquet(str(tmp_path / "outbox" / "activities"))
    assert decode_records(outbox_df).filter("reason IS NOT NULL").isEmpty()
    unpublished_df = spark.read.parquet(str(tmp_path / "unpublished_readings"))
    columns = "device", "city_code", "log_date", "activity_type", "quantity"
    assert_rows_equal(sorted_rows(unpublished_df, *columns), expected_unpublished)


def test_splitting_large_groups_does_not_change_messages(
    spark, many_partitions, awkward_tables
):
    unsplit_df = publish_activity_messages(spark, awkward_tables)
    group_sizes = [size for (size,) in sorted_rows(unsplit_df, "readings")]
    split_df = publish_activity_messages(
        spark, awkward_tables, readings_per_task=min(group_sizes)
    )
    assert sorted_rows(split_df) == sorted_rows(unsplit_df) and min(group_sizes) < max(
        group_sizes
    )


def test_access_documents_round_trip_through_messages(spark, awkward_tables):
    documents_df = Tables(spark, awkward_tables)["access_docs"].filter(
        F.col("accesses").isNotNull()
    )
    published_df = publish_access_messages(spark, awkward_tables)
    assert_rows_equal(
        sorted_rows(published_df.drop("payload")), sorted_rows(documents_df)
    )

    records = make_topic_records(
        "facilities", *(payload for (payload,) in sorted_rows(published_df, "payload"))
    )
    consumed_df = ingest_accesses(spark, make_tables(spark, topic_records=records))
    assert_rows_equal(
        sorted_rows(consumed_df, *documents_df.columns[1:]),
        sorted_rows(documents_df.drop("doc_id")),
    )
