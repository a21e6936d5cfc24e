"""Tests that updates to persisted state are atomic and loads are idempotent."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from tallymeans.errors import TallymeansError
from tallymeans.operators.word_counts import add_counts
from tallymeans.plans.stored_assignments import AssignmentTable
from tallymeans.plans.stored_counts import IncrementalCounts, MergedCounts
from tallymeans.sources import filesystem, growing_tables, workspace
from tallymeans.sources.journal import Journal
from tallymeans.sources.snapshots import SnapshotStore
from tallymeans.sources.tables import create_local_df
from tests.brute_force import collect_sorted


@contextmanager
def stopped_before_commit():
    """Simulate a crash after an update writes its rows but before it commits."""
    failing_append = patch.object(Journal, "append", side_effect=InterruptedError)
    with failing_append, pytest.raises(InterruptedError):
        yield


def list_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("*"))


def test_stale_writer_fails_instead_of_overwriting(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    stale_writer = Journal(spark, str(tmp_path))
    writer.append({"by": "first"})
    with pytest.raises(FileExistsError):
        stale_writer.append({"by": "second"})
    assert stale_writer.entries() == [{"by": "first"}]


def test_reopened_journal_finds_latest_entry(spark, tmp_path):
    for entry_no in range(20):
        Journal(spark, str(tmp_path)).append({"number": entry_no})
        assert Journal(spark, str(tmp_path)).last() == {"number": entry_no}


def test_commit_replaces_only_specified_parts(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.commit({"a": spark.range(2), "b": spark.range(10, 11)}, first=1)
    previous_df = store.read("id BIGINT", ["a"])
    store.commit({"a": spark.range(5, 6)}, second=2)
    reopened = SnapshotStore(spark, str(tmp_path))
    assert collect_sorted(reopened.read("id BIGINT")) == [(5,), (10,)]
    assert reopened.notes == {"first": 1, "second": 2}
    (unused_dir,) = reopened.unused_folders()
    assert (
        collect_sorted(previous_df)
        == collect_sorted(spark.read.parquet(unused_dir))
        == [(0,), (1,)]
    )


def test_small_loads_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(growing_tables, "MAX_PARTS", 3)
    store = SnapshotStore(spark, str(tmp_path))
    expected = Counter()
    base_parts = []
    totals = growing_tables.IncrementalTable(
        "totals", "word STRING, n BIGINT", add_counts
    )
    for size in [5000, *[10] * 5, 9000, 10]:
        batch_df = spark.range(size).selectExpr("string(id) AS word", "1L AS n")
        store.commit(totals.add(store, batch_df))
        expected.update(map(str, range(size)))
        assert dict(totals.read(store).collect()) == expected and len(store.parts) <= 3
        base_parts.append(store.parts["totals-0"])
    assert len(set(base_parts[:-1])) == 1 and list(store.parts) == ["totals-0"]


def test_store_expires_only_own_snapshots_and_still_detects_write_conflicts(
    spark, tmp_path
):
    stale_store = SnapshotStore(spark, str(tmp_path))
    stale_store.commit({"a": spark.range(1)})
    store = SnapshotStore(spark, str(tmp_path), kept_states=1)
    for size in (2, 3, 4):
        store.commit({"a": spark.range(size)})
    assert (
        stale_store.read("id BIGINT").count() == 1 and len(store.unused_folders()) == 1
    )
    with pytest.raises(FileExistsError):
        stale_store.commit({})
    assert SnapshotStore(spark, str(tmp_path)).read("id BIGINT").count() == 4


def test_runs_are_merged_exactly_once(spark, tmp_path):
    rows = [
        (1, "pair", "(a,2)"),
        (1, "pair", "(a,2)"),
        (2, "tab", "a\t1"),
        (2, "tab", "b\t5"),
    ]
    lines_df = create_local_df(
        spark, "run_id BIGINT, style STRING, line STRING", [*rows, (3, "tab", "?")]
    )
    assert MergedCounts(spark, str(tmp_path)).merge(lines_df.filter("run_id = 1"))
    with stopped_before_commit():
        MergedCounts(spark, str(tmp_path)).merge(lines_df)
    totals = MergedCounts(spark, str(tmp_path))
    assert (
        collect_sorted(totals.counts()) == [("a", 4, 1)]
        and totals.quarantine().isEmpty()
    )
    assert totals.merge(lines_df)
    files_before = list_files(tmp_path)
    assert not totals.merge(lines_df) and list_files(tmp_path) == files_before
    assert collect_sorted(totals.counts()) == [("a", 5, 2), ("b", 5, 1)]
    assert collect_sorted(totals.quarantine()) == [(3, "tab", "?", "format")]


def test_incremental_load_counts_new_lines_exactly_once(spark, tmp_path):
    monday = datetime(2025, 5, 5, 23, 59, 59, 999999)
    tuesday = datetime(2025, 5, 6)
    rows = [(monday, "a b a"), (tuesday, "a c"), (tuesday, None)]
    lines_df = create_local_df(spark, "received_at TIMESTAMP_NTZ, line STRING", rows)
    assert IncrementalCounts(spark, str(tmp_path)).load(lines_df, until=monday)
    with stopped_before_commit():
        IncrementalCounts(spark, str(tmp_path)).load(lines_df)
    totals = IncrementalCounts(spark, str(tmp_path))
    assert totals.loaded_until == monday
    assert collect_sorted(totals.counts().select("word", "n")) == [("a", 2), ("b", 1)]
    assert totals.load(lines_df)
    files_before = list_files(tmp_path)
    assert not totals.load(lines_df) and list_files(tmp_path) == files_before
    first_day = date(2025, 5, 5)
    last_day = date(2025, 5, 6)
    expected = [
        ("a", 3, first_day, last_day),
        ("b", 1, first_day, first_day),
        ("c", 1, last_day, last_day),
    ]
    assert collect_sorted(totals.counts()) == expected


def test_assignments_are_upserted(spark, tmp_path):
    def make_assignments_df(*rows):
        return create_local_df(spark, "id BIGINT, cluster_no INT", rows)

    AssignmentTable(spark, str(tmp_path)).merge(
        make_assignments_df((1, 0), (2, 0), (3, 1))
    )
    updates_df = make_assignments_df((2, 1), (3, 1), (4, 2))
    with stopped_before_commit():
        AssignmentTable(spark, str(tmp_path)).merge(updates_df)
    table = AssignmentTable(spark, str(tmp_path))
    assert collect_sorted(table.assignments()) == [(1, 0), (2, 0), (3, 1)]
    expected_report = [
        (1, 0, 0, "kept"),
        (2, 0, 1, "updated"),
        (3, 1, 1, "kept"),
        (4, None, 2, "inserted"),
    ]
    assert collect_sorted(table.merge(updates_df)) == expected_report
    assert {row.outcome for row in table.merge(updates_df).collect()} == {"kept"}
    assert collect_sorted(table.assignments()) == [(1, 0), (2, 1), (3, 1), (4, 2)]


def test_materialize_writes_under_shared_root(spark):
    (file,) = workspace.materialize(spark.range(1).coalesce(1)).inputFiles()
    assert workspace.shared_root(spark).removeprefix("file:") in file


def test_scratch_scope_removes_only_its_own_scratch_dirs(spark):
    outer_dir = workspace.scratch_folder(spark)
    with pytest.raises(InterruptedError), workspace.scratch_scope():
        inner_dir = workspace.scratch_folder(spark)
        results_dir = workspace.results_folder(spark, "job")
        raise InterruptedError
    assert filesystem.exists(spark, outer_dir) and filesystem.exists(spark, results_dir)
    assert not filesystem.exists(spark, inner_dir)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(TallymeansError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(sparkContext=context, conf={}))
