"""Test that streaming and merge results are independent of batch boundaries, batch order and restarts."""

import random
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from tabprep.plans.revisions import LatestRecordsTable
from tabprep.queries import loading, loading_sql, streams, streams_sql
from tabprep.roles import Roles
from tabprep.sources import versioned
from tabprep.sources.deliveries import LoadResult
from tabprep.sources.versioned import VersionedTable
from tabprep.streaming import monitors
from tabprep.streaming.base import read_parquet_stream, deduplicate_within_batches
from tests import made_up_tables
from tests.helpers import assert_same_table, column, numbered, run_sql

INCREMENTAL_JOBS = {
    streams.stream_load_files: streams_sql.STREAM_LOAD_FILES,
    streams.stream_clean_recaps: streams_sql.STREAM_CLEAN_RECAPS,
    streams.stream_quality_by_day: streams_sql.STREAM_QUALITY_BY_DAY,
    streams.stream_district_stats: streams_sql.STREAM_DISTRICT_STATS,
    streams.stream_correlations: streams_sql.STREAM_CORRELATIONS,
    loading.merge_revised_recaps: loading_sql.MERGE_REVISED_RECAPS,
}


def write_input_batch(data_dir, batch_index: int, num_batches: int = 2) -> None:
    """Write one batch of the shuffled feed and files, so that duplicates and revisions span batches."""
    tables = made_up_tables.messy()
    made_up_tables.write_rows(
        tables["case_recaps"], "case_recaps", data_dir / "case_recaps.parquet"
    )
    for name in "recap_feed", "recap_files":
        random.Random(0).shuffle(tables[name])
        made_up_tables.write_rows(
            tables[name][batch_index::num_batches],
            name,
            data_dir / f"{name}.parquet" / f"{batch_index}.parquet",
        )


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_restarts_do_not_lose_or_duplicate_records(spark, tmp_path, job):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    for batch_index in 0, 1, None:
        if batch_index is not None:
            write_input_batch(data_dir, batch_index)
        assert_same_table(
            job(spark, str(data_dir), output_dir),
            run_sql(INCREMENTAL_JOBS[job], data_dir),
        )


@pytest.mark.parametrize(
    "job", [streams.stream_quality_by_day, streams.stream_district_stats]
)
def test_batch_replay_after_post_write_failure_is_idempotent(
    spark, tmp_path, monkeypatch, job
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    write_marker = versioned.write_json
    write_input_batch(data_dir, 0)
    job(spark, str(data_dir), output_dir)
    write_input_batch(data_dir, 1)

    def write_marker_then_fail(*args):
        write_marker(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(versioned, "write_json", write_marker_then_fail)
        job(spark, str(data_dir), output_dir)
    assert_same_table(
        job(spark, str(data_dir), output_dir), run_sql(INCREMENTAL_JOBS[job], data_dir)
    )


def test_state_store_uses_rocksdb_and_shuffle_partitions_without_changing_session(
    spark, small_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    original_conf = session.conf.getAll
    assert streams.stream_quality_by_day(session, small_dir, str(tmp_path)).count() > 0
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert len(list((tmp_path / "checkpoint" / "state" / "0").glob("[0-9]*"))) == 3
    assert session.conf.getAll == original_conf and not session.streams.active


def test_hot_key_is_deduplicated_before_state_shuffle(spark):
    df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id) AS key"
    )
    assert deduplicate_within_batches(df, ["key"]).selectExpr(
        "count(key)", "count(1) - count(key)"
    ).first() == (6000, 3)


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    content = (
        made_up_tables.to_csv_text([made_up_tables.generate_recap(random.Random(0))])
        + "too,short\n"
    )
    for file_count, name in enumerate(["1.csv", "2.Csv"], 1):
        (input_dir / name).write_bytes(content.encode())
        assert (
            streams.stream_load_files(spark, str(input_dir), str(output_dir))
            .first()
            .n_files
            == file_count
        )
        result = LoadResult(
            spark.read.parquet(str(output_dir / "table")).withColumn(
                "accepted", F.expr("boolean(accepted)")
            )
        )
        assert (
            result.accepted.count()
            == result.quarantined.select("file_id").distinct().count()
            == file_count
        )


def test_stats_with_revisions_and_duplicates_match_expected_values(spark, tmp_path):
    schema = "report long, g string, k int, x long, y long"
    feed_dir = str(tmp_path / "feed")
    batches = [(2, "a", 1, 10, 1), (3, "a", 2, 2, 5)], [
        (1, "a", 1, 6, 3),
        (4, "a", 2, 14, -1),
        (2, "a", 1, 10, 1),
    ]
    for rows in batches:
        batch_df = spark.createDataFrame(rows, schema)
        batch_df.coalesce(1).write.parquet(feed_dir, mode="append")
        reports_df = read_parquet_stream(spark, feed_dir, batch_df.schema)
        stats_job = monitors.revised_group_stats_job(
            reports_df, ["g", "k"], ["report"], ["g"], "x", str(tmp_path / "stats")
        )
        stats_job.catch_up(state_partitions=1)
    assert stats_job.read().collect() == [
        ("a", 2, 12, pytest.approx(8**0.5), 10, 14, 24)
    ]
    correlations_df = monitors.correlation_job(
        reports_df, "report", ["x", "y"], str(tmp_path / "pairs")
    ).catch_up(1)
    assert correlations_df.collect() == [
        ("x", "y", 4, pytest.approx(-40 / 3), pytest.approx(-1), "high")
    ]


def test_merge_writes_only_latest_report_per_key(spark, tmp_path):
    history_df = spark.range(1000).selectExpr(
        "id", "nullif(id % 500, 7) AS k", "id AS x"
    )
    table = LatestRecordsTable.open(str(tmp_path), history_df, Roles("id", keys=("k",)))
    early = datetime(2021, 3, 1)
    late = datetime(2021, 3, 2)
    rows = [
        (1, late, 3, -1),
        (2, early, 3, -2),
        (3, None, None, None),
        (4, None, 900, -4),
        (5, None, 900, -5),
    ]
    reports_df = spark.createDataFrame(
        rows, "report long, at timestamp_ntz, k long, x long"
    )
    for _ in range(2):
        table.merge(reports_df, "report", "at")
        assert spark.read.parquet(str(tmp_path / "*")).count() == 500 + 3
    upserted = {
        (3, -1, "updated", 1),
        (None, None, "updated", 3),
        (900, -5, "inserted", 5),
    }
    assert set(table.read().collect()) == upserted | {
        (k, k + 500, "kept", k + 500) for k in set(range(500)) - {3, 7}
    }


def test_uncommitted_writes_are_invisible_and_superseded_versions_are_removable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_CHANGES", 2)
    df = numbered(spark, "x long", list(range(40)))
    table = VersionedTable(spark, str(tmp_path), df.schema, ["id"])
    assert table.read().isEmpty()
    table.upsert(df)
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        table.upsert(
            df.selectExpr("id", "IF(id = 39, raise_error('stopped'), -x) AS x")
        )
    df.selectExpr("id", "-1L AS x").write.parquet(str(tmp_path / "00000007"))
    assert column(table.read(), "x") == list(range(40))

    for value in 5, None, 6:
        assert str(tmp_path / "00000001") not in table.superseded_folders()
        table.upsert(numbered(spark, "x long", [value]))
        assert column(table.read(), "x") == [value, *range(1, 40)]
    (active_dir,) = set(map(str, tmp_path.iterdir())) - set(table.superseded_folders())
    assert all(active_dir in path for path in table.read().inputFiles())
