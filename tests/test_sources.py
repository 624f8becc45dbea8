"""Test text file sources, Kafka reader options, starting offsets and the shared workspace directory."""

import json
import os
import tempfile
from datetime import datetime
from types import SimpleNamespace

import pytest

from airtally.operators.offsets import (
    latest_commits,
    positions_as_hashes,
    positions_in_hashes,
    saved_positions,
    start_positions,
)
from airtally.sources.kafka import KafkaTopic, as_log_records
from airtally.sources.text_files import read_log_files, read_province_file
from airtally.workspace import materialize, run_concurrently, get_shared_folder
from tests.builders import START, at, log, table
from tests.compare import assert_rows, collect_rows

POSITIONS_SCHEMA = "topic string, partition_id bigint, next_offset bigint"


@pytest.mark.parametrize("piece_size", ["16", "1m"])
def test_read_province_file(spark, tmp_path, settings, piece_size):
    settings({"spark.sql.files.maxPartitionBytes": piece_size})
    path = tmp_path / "provinces.txt"
    text = "\N{BYTE ORDER MARK}017 岚珀\r\n17 Old\n\n777\n989\tTab\n 440 Indented\n300  Gap\r17 New name\n200 岚珀"
    path.write_bytes(text.encode())
    assert_rows(
        read_province_file(spark, str(path)),
        [("017", "岚珀"), ("17", "New"), ("200", "岚珀")],
    )


def test_read_log_files_returns_all_lines_with_arrival_day_and_path(spark, tmp_path):
    day_by_file = {
        "arrival_day=20240101/a.log": "20240101",
        "20230101/20240102/host/b.log": "20240102",
        "c.log": "19700102",
    }
    for name in day_by_file:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("{}\n\n{}\n")
        os.utime(tmp_path / name, (86_400, 86_400))
    expected = [
        (line, day, f"file:{tmp_path / name}")
        for name, day in day_by_file.items()
        for line in ("{}", "", "{}")
    ]
    assert_rows(read_log_files(spark, str(tmp_path)), expected)


def test_kafka_starting_offsets_use_saved_offsets_and_cover_all_partitions(spark):
    # Placeholder broker address; no connection is made.
    topic = KafkaTopic(
        "broker.invalid:9092", "top-up", partitions=2, options={"minPartitions": "8"}
    )
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "top-up",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "60000",
        "minPartitions": "8",
    }
    saved_offsets = table(
        spark,
        POSITIONS_SCHEMA,
        [("top-up", 1, 2**33), ("top-up", 2, 5), ("retired", 0, 5)],
    )
    for start, sentinel_offset in (("latest", -1), ("earliest", -2)):
        assert json.loads(
            topic.reader_options(saved_offsets, start)["startingOffsets"]
        ) == {"top-up": {"0": sentinel_offset, "1": 2**33}}
    with pytest.raises(ValueError, match="start must be"):
        topic.reader_options(start="now")


def test_converts_kafka_rows_to_log_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = as_log_records(
        table(spark, schema, [(None, '{"k":"北"}'.encode(), "top-up", 0, 0, START)])
    )
    expected = log(spark, ['{"k":"北"}'])
    assert records.dtypes == expected.dtypes
    assert_rows(records, expected)


def test_start_positions(spark):
    schema = (
        "topic string, partition_id bigint, record_offset bigint, append_time timestamp"
    )
    records = table(
        spark,
        schema,
        [
            ("t", 0, 5, at(hours=1)),
            ("t", 0, 7, at()),
            ("t", 0, 9, at(hours=1)),
            ("t", 1, 3, at(hours=1)),
        ],
    )
    saved_offsets = table(spark, POSITIONS_SCHEMA, [("t", 0, 6), ("t", 2, 1)])
    assert_rows(start_positions(records), [("t", 0, 10), ("t", 1, 4)])
    assert_rows(start_positions(records, at=at(hours=1)), [("t", 0, 8)])
    assert_rows(
        start_positions(records, saved_offsets), [("t", 0, 6), ("t", 1, 4), ("t", 2, 1)]
    )
    assert_rows(start_positions(records, saved_offsets, "earliest"), saved_offsets)
    with pytest.raises(ValueError, match="time zone"):
        start_positions(records, at=datetime(2024, 1, 1))


def test_offsets_round_trip_through_hashes_with_hyphenated_topics(rough):
    hashes = positions_as_hashes(latest_commits(rough.offset_commits()))
    assert ("monitor", "top-up-1-0") in collect_rows(hashes, "hash_key", "hash_field")
    assert_rows(
        positions_in_hashes(hashes, "monitor"),
        saved_positions(rough.offset_commits(), "monitor"),
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )
    assert_rows(materialized, [(0,), (1,), (2,)])


def test_checkpoint_dir_is_optional_only_in_local_mode(tmp_path, monkeypatch):
    def make_fake_session(master):
        dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: dirs[-1],
            setCheckpointDir=dirs.append,
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    local_session = make_fake_session("local[2]")
    assert {get_shared_folder(local_session), get_shared_folder(local_session)} == set(
        map(str, tmp_path.iterdir())
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
