"""Tests for streaming job failure recovery and online k-means models."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tallymeans.errors import BadInputError, TallymeansError
from tallymeans.operators.word_counts import word_count
from tallymeans.queries import inputs, streams
from tallymeans.sources.journal import Journal
from tallymeans.sources.tables import SCHEMAS, read_table, create_local_df, table_path
from tallymeans.streaming.arrivals import read_file_stream, replay
from tallymeans.streaming.jobs import is_new_batch
from tallymeans.streaming.online import DailyKMeans, DecayingKMeans
from tallymeans.streaming.points import DriftMonitor, PointLabeler, RunningClusterMeans
from tallymeans.streaming.words import (
    DailyTopWords,
    LineDeduplicator,
    RunningWordCounts,
)
from tests import brute_force
from tests.brute_force import make_points_df, collect_sorted
from tests.comparing import assert_same_rows
from tests.odd_tables import CLUSTER_CENTERS


def ingest_batch(job, batch_df, input_dir: Path) -> None:
    batch_df.coalesce(1).write.mode("append").parquet(str(input_dir))
    job.catch_up(read_file_stream(job.spark, str(input_dir), batch_df.schema))


def remove_first_commit(job_dir: Path) -> None:
    """Delete the checkpoint commit to simulate a crash just after the first batch was written."""
    commits = list(job_dir.glob("checkpoints/*/commits/*0*"))
    assert commits
    for commit in commits:
        commit.unlink()


@pytest.mark.parametrize(
    ("job_type", "table"),
    [
        (RunningWordCounts, "text_lines"),
        (DailyTopWords, "text_lines"),
        (LineDeduplicator, "text_lines"),
        (PointLabeler, "point_lines"),
        (RunningClusterMeans, "specimens"),
        (DriftMonitor, "specimens"),
        (DailyKMeans, "specimens"),
    ],
)
def test_batch_replay_is_idempotent(spark, odd_tables, tmp_path, job_type, table):
    if table == "specimens":
        input_df = inputs.specimens(
            spark, odd_tables, "label", "measured_at", "received_at"
        )
    else:
        input_df = read_table(spark, odd_tables, table)
    first_batch_filter = (
        "line_id < 100"
        if table == "point_lines"
        else "received_at <= '2025-05-11 00:00:00'"
    )

    def make_job(name):
        return job_type(
            spark,
            str(tmp_path / name),
            *([] if table == "text_lines" else [CLUSTER_CENTERS]),
        )

    assert make_job("stopped").result().isEmpty()
    ingest_batch(
        make_job("stopped"), input_df.filter(first_batch_filter), tmp_path / "in parts"
    )
    remove_first_commit(tmp_path / "stopped")
    ingest_batch(
        make_job("stopped"),
        input_df.filter(f"NOT ({first_batch_filter})"),
        tmp_path / "in parts",
    )
    ingest_batch(make_job("unbroken"), input_df, tmp_path / "at once")
    assert_same_rows(
        make_job("stopped").result().toArrow(), make_job("unbroken").result().toArrow()
    )


def test_lost_checkpoint_is_detected():
    assert is_new_batch(0, None) and not is_new_batch(4, {"batch_id": 4})
    with pytest.raises(TallymeansError, match="checkpoint"):
        is_new_batch(0, {"batch_id": 4})


def test_lines_redelivered_after_restart_are_deduplicated(spark, odd_tables, tmp_path):
    lines_df = read_table(spark, odd_tables, "text_lines")
    for _ in range(2):
        ingest_batch(
            job := LineDeduplicator(spark, f"{tmp_path}/job"), lines_df, tmp_path / "in"
        )
    assert collect_sorted(job.lines().drop("n_words")) == collect_sorted(
        lines_df.distinct()
    )


def test_deduplication_distinguishes_lines_sharing_an_index_row(spark, tmp_path):
    for line_numbers in (range(-3, 130, 2), range(-3, 130, 3), range(-3, 130)):
        rows = [
            (1, line_no, "f", None, datetime(2025, 5, 5), "a b")
            for line_no in line_numbers
        ]
        job = LineDeduplicator(spark, f"{tmp_path}/job")
        ingest_batch(
            job, create_local_df(spark, SCHEMAS["text_lines"], rows), tmp_path / "in"
        )
    assert collect_sorted(job.lines().select("line_no")) == [
        (line_no,) for line_no in range(-3, 130)
    ]


def test_duplicate_received_days_later_is_counted_once(spark, tmp_path):
    job = LineDeduplicator(spark, str(tmp_path))
    for batch_id, days in enumerate([(6, 5), (), (9,)]):
        rows = [(1, 0, "f", None, datetime(2025, 5, day), "a b") for day in days]
        job.merge(create_local_df(spark, SCHEMAS["text_lines"], rows), batch_id)
    assert collect_sorted(job.result()) == [("f", 1, 2)]
    assert job.lines().first().received_at == datetime(2025, 5, 5)


def test_state_size_stays_bounded_over_fifty_batches(spark, tmp_path):
    job = RunningWordCounts(spark, str(tmp_path))
    batch_df = brute_force.make_lines_df(spark, ["a b a"])
    stored_bytes = []
    for batch_id in range(50):
        job.merge(batch_df, batch_id)
        stored_bytes.append(sum(path.stat().st_size for path in tmp_path.rglob("*.*")))
    assert collect_sorted(job.result()) == [("a", 100), ("b", 50)]
    assert max(stored_bytes[25:]) < 1.05 * max(stored_bytes[:25])
    assert len(list(tmp_path.glob("table/journal/*.json"))) == 4


@pytest.mark.parametrize("files", [1, 30])
def test_replay_batch_count_is_independent_of_file_count(
    spark, odd_tables, tmp_path, files
):
    lines_df = read_table(spark, odd_tables, "text_lines")
    lines_df.repartition(files).write.parquet(table_path(str(tmp_path), "text_lines"))
    job = RunningWordCounts(spark, f"{tmp_path}/job")
    with patch.object(job, "catch_up", wraps=job.catch_up) as catch_up_spy:
        counts_df = replay(job, str(tmp_path), "text_lines")
    assert (catch_up_spy.call_count, job.store.notes) == (3, {"batch_id": 2})
    assert collect_sorted(counts_df) == collect_sorted(word_count(lines_df, "space"))


def test_undated_and_late_lines_are_quarantined(spark, odd_tables, tmp_path):
    lines_df = read_table(spark, odd_tables, "text_lines")
    ingest_batch(
        job := DailyTopWords(spark, f"{tmp_path}/job"), lines_df, tmp_path / "in"
    )
    expected_df = lines_df.filter(
        "written_at IS NULL OR received_at - written_at > INTERVAL 1 DAY"
    )
    assert collect_sorted(job.set_aside()) == collect_sorted(expected_df) != []


@pytest.mark.parametrize("k", [3, 30])
def test_every_point_line_is_either_labeled_or_quarantined(
    spark, odd_tables, tmp_path, k
):
    lines_df = read_table(spark, odd_tables, "point_lines")
    job = PointLabeler(
        spark, f"{tmp_path}/job", brute_force.make_blobs(k, CLUSTER_CENTERS)
    )
    ingest_batch(job, lines_df, tmp_path / "in")
    output_ids_df = (
        job.result().select("line_id").union(job.quarantine().select("line_id"))
    )
    assert collect_sorted(output_ids_df) == collect_sorted(lines_df.select("line_id"))
    assert {row.verdict for row in job.quarantine().collect()} == {
        "blank",
        "width",
        "number",
    }


def make_timestamped_points_df(spark, *points):
    rows = [(i, [x], datetime(2025, 5, day)) for i, (day, x) in enumerate(points)]
    return create_local_df(
        spark, "id BIGINT, features ARRAY<DOUBLE>, received_at TIMESTAMP_NTZ", rows
    )


def test_each_day_is_applied_exactly_once_after_mid_batch_failure(spark, tmp_path):
    points_df = make_timestamped_points_df(spark, (1, 2.0), (2, 4.0), (3, 9.0))
    original_append = Journal.append

    def fail_on_second_day(journal, entry):
        if journal.entries():
            raise InterruptedError
        original_append(journal, entry)

    failing_append = patch.object(Journal, "append", fail_on_second_day)
    with failing_append, pytest.raises(StreamingQueryException):
        ingest_batch(
            DailyKMeans(spark, f"{tmp_path}/job", [[0], [10]]),
            points_df,
            tmp_path / "in",
        )
    job = DailyKMeans(spark, f"{tmp_path}/job", [[0], [10]])
    assert job.centers().tolist() == [[2], [10]]
    ingest_batch(job, make_timestamped_points_df(spark, (3, 6.25)), tmp_path / "in")
    expected = [
        *[(1, 1, [2]), (0, 0, [10])],
        *[(1, 2, [3]), (0, 0, [10])],
        *[(1, 3, [12.25 / 3]), (1, 1, [9])],
    ]
    assert [row[2:] for row in collect_sorted(job.result())] == expected


def test_out_of_order_days_raise_error(spark, tmp_path):
    job = DailyKMeans(spark, str(tmp_path), [[0]])
    job.learn(make_timestamped_points_df(spark, (2, 1.0)), 0)
    with pytest.raises(BadInputError, match="2025-05-01"):
        job.learn(make_timestamped_points_df(spark, (1, 1.0)), 1)


@pytest.mark.parametrize(("decay", "center"), [(1.0, 4.0), (0.5, 5.5), (0.0, 10.0)])
def test_decay_downweights_old_points_and_replay_is_idempotent(
    spark, tmp_path, decay, center
):
    job = DecayingKMeans(spark, str(tmp_path), [[7.0]], decay)
    job.learn(make_points_df(spark, [[0], [2]]), 0)
    job.learn(make_points_df(spark, []), 1)
    for _ in range(2):
        job.learn(make_points_df(spark, [[10]]), 2)
    assert job.centers().tolist() == [[center]] and job.result().count() == 2


def test_decaying_kmeans_tracks_drift_and_reinitializes_empty_cluster(spark, tmp_path):
    job = DecayingKMeans(spark, str(tmp_path), [[5, 0], [500, 500]], decay=0.2)
    for batch_id in range(6):
        true_centers = np.array([[0, batch_id], [10, batch_id]])
        job.learn(
            make_points_df(
                spark, brute_force.make_blobs(400, true_centers, seed=batch_id)
            ),
            batch_id,
        )
    np.testing.assert_allclose(sorted(job.centers().tolist()), true_centers, atol=0.45)
    assert collect_sorted(
        job.result().filter("revived").select("batch_no", "cluster_no")
    ) == [(0, 1)]


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_decaying_kmeans_query_reduces_prediction_error_over_batches(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = streams.stream_kmeans_forgetful(spark, data_dir).collect()
    first_batch, last_batch = rows[:6], rows[-6:]
    assert sum(row.n for row in rows) == inputs.specimens(spark, data_dir).count()
    assert [row.revived for row in first_batch] == [row.n == 0 for row in first_batch]
    first_mse, last_mse = (
        sum(r.inertia for r in b) / sum(r.n for r in b)
        for b in (first_batch, last_batch)
    )
    assert last_mse < first_mse
