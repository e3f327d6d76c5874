"""Tests for StoredTable and the feed-driven ExperimentStore and PairFoldStore."""

import random
from collections import Counter
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from pairfold.plans.feed import ExperimentStore, PairFoldStore
from pairfold.runtime.storage import StoragePath
from pairfold.sources import stored_table
from pairfold.sources.manifest import commit_manifest, read_latest_manifest
from pairfold.sources.stored_table import StoredTable
from tests.support import (
    EXPERIMENT_SCHEMA,
    NAN,
    to_multiset,
    make_experiment_rows,
    frame,
    greedy_folds,
    get_pair_key,
    filter_valid_rows,
)

VERSIONED_SCHEMA = "key int, version int, value string"


def test_rejects_conflicting_manifest_commit(spark, tmp_path):
    folder = StoragePath(spark, str(tmp_path))
    commit_manifest(folder, None, {"writer": "first"})
    with pytest.raises(FileExistsError):
        commit_manifest(folder, None, {"writer": "second"})
    assert read_latest_manifest(folder)["writer"] == "first"


def test_read_fails_for_missing_table_but_allows_empty_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(frame(spark, [], VERSIONED_SCHEMA))
    assert (
        table.read().columns == ["key", "version", "value"] and table.read().isEmpty()
    )


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "with space"), partition_by=["value"])
    for batch_id in (0, 1, 1):
        table.append(frame(spark, [(batch_id, 0, "a b/%")], VERSIONED_SCHEMA), batch_id)
    assert to_multiset(table.read()) == to_multiset([(0, 0, "a b/%"), (1, 0, "a b/%")])
    with pytest.raises(ValueError, match="other columns"):
        table.append(frame(spark, [(2, 0, "c")], VERSIONED_SCHEMA).drop("version"))


@pytest.mark.parametrize("key", ["id", "format_string('é%05d', id)"])
def test_key_lookup_prunes_writes_by_key_range(spark, tmp_path, monkeypatch, key):
    def read_writes_spy(table, manifest, writes):
        scanned_writes.extend(writes)
        return original_read_writes(table, manifest, writes)

    def ingest_batch(*ids):
        scanned_writes.clear()
        table = StoredTable(spark, str(tmp_path), key="key")
        batch_df = (
            frame(spark, zip(ids), "id bigint")
            .coalesce(1)
            .selectExpr("id", f"{key} AS key")
        )
        table.append(table.unseen(batch_df))
        return len(scanned_writes)

    scanned_writes = []
    original_read_writes = StoredTable._read_writes
    monkeypatch.setattr(StoredTable, "_read_writes", read_writes_spy)
    assert [ingest_batch(*range(10 * i, 10 * i + 12)) for i in range(8)] == [0] + [
        1
    ] * 7
    assert ingest_batch(3, 3, 81, 82) == 2
    assert ingest_batch(-1, 83) == ingest_batch() == 0
    assert to_multiset(
        StoredTable(spark, str(tmp_path)).read().select("id")
    ) == to_multiset(zip(range(-1, 84)))


def test_writes_without_key_range_are_always_scanned(spark, tmp_path):
    def make_df(*keys):
        return frame(spark, [(key, 1, "value") for key in keys], VERSIONED_SCHEMA)

    StoredTable(spark, str(tmp_path)).append(make_df(*range(20)))
    table = StoredTable(spark, str(tmp_path), key="key")
    table.upsert(make_df(30), ["key"], ["version"])
    table.append(make_df(None))
    assert to_multiset(table.unseen(make_df(1, 25, 30, None))) == to_multiset(
        make_df(25, None)
    )


def test_reads_latest_manifest_after_each_commit(spark, tmp_path):
    folder = StoragePath(spark, str(tmp_path))
    manifest = None
    for _ in range(18):
        manifest = commit_manifest(folder, manifest, {})
        assert read_latest_manifest(folder) == manifest


def test_upsert_keeps_highest_version_per_key(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "with space"))
    table.append(
        frame(spark, [(1, 1, "old"), (2, 1, "beside it")], VERSIONED_SCHEMA).coalesce(1)
    )
    table.append(frame(spark, [(3, 5, "elsewhere")], VERSIONED_SCHEMA))
    changes = [(1, 3, "new"), (1, 2, "between"), (3, 4, "stale"), (4, 1, "added")]
    table.upsert(frame(spark, changes, VERSIONED_SCHEMA), ["key"], ["version"])
    result_df = table.read().select("key", "value")
    assert to_multiset(result_df) == to_multiset(
        [(1, "new"), (2, "beside it"), (3, "elsewhere"), (4, "added")]
    )


def test_sparse_upserts_do_not_rewrite_files_until_compaction(
    spark, tmp_path, monkeypatch
):
    def make_df(keys, version):
        return frame(spark, [(key, version, "value") for key in keys], VERSIONED_SCHEMA)

    def upsert_and_verify(keys, version):
        table.upsert(make_df(keys, version), ["key"], ["version"])
        expected.update(dict.fromkeys(keys, version))
        assert to_multiset(table.read().drop("value")) == to_multiset(expected.items())
        return set(table.read().inputFiles())

    monkeypatch.setattr(stored_table, "_MAX_DELTAS", 2)
    table = StoredTable(spark, str(tmp_path))
    expected = dict.fromkeys(range(1_000), 0)
    table.replace(make_df(expected, 0))
    base_files = set(table.read().inputFiles())
    assert (
        base_files
        < upsert_and_verify(range(0, 1_100, 50), 1)
        < upsert_and_verify(range(0, 1_100, 75), 2)
    )
    assert not table.unused_files()
    assert (
        base_files < upsert_and_verify(range(0, 1_100, 100), 3) and table.unused_files()
    )
    with pytest.raises(ValueError, match="merged by"):
        table.upsert(make_df([1], 4), ["value"], ["version"])
    assert not base_files & upsert_and_verify(range(0, 1_100, 4), 4)
    assert base_files < set(table.unused_files())
    assert all(Path(urlparse(file).path).exists() for file in base_files)


def test_experiment_store_handles_out_of_order_and_overlapping_batches(spark, tmp_path):
    rng = random.Random(5)
    snapshot = [(row_no, 0.0) for row_no in range(10)]
    messages = [
        (
            i,
            datetime(2025, 1, rng.randint(1, 3)),
            rng.randint(5, 15),
            rng.choice([i / 2, None, NAN]),
        )
        for i in range(40)
    ]
    sorted_messages = sorted(messages, key=lambda message: (message[1], message[0]))
    expected = dict(snapshot) | {
        row_no: synergy for _, _, row_no, synergy in sorted_messages
    }

    def make_feed_df(rows):
        return frame(
            spark,
            rows,
            "message_id bigint, sent_at timestamp_ntz, row_no int, y double",
        )

    store = ExperimentStore(spark, str(tmp_path), "row_no")
    store.create_if_absent(frame(spark, snapshot, "row_no int, y double"))
    for batch in (
        sorted_messages[25:],
        sorted_messages[:10] * 2,
        sorted_messages[5:30],
    ):
        store.apply(make_feed_df(batch))
    assert to_multiset(store.read()) == to_multiset(expected.items())
    version = store.table.version
    store.create_if_absent(frame(spark, snapshot, "row_no int, y double"))
    store.apply(make_feed_df(messages))
    assert store.table.version == version


def test_extending_pair_folds_preserves_assignments_even_after_write_failure(
    spark, tmp_path, monkeypatch
):
    rows = filter_valid_rows(make_experiment_rows())
    batches = rows[:40], rows[40:80], rows[80:]
    fold_by_pair, expected = {}, []
    for extension, batch in enumerate(batches):
        assigned_folds = [row[1] for row in expected] + [
            fold_by_pair.get(get_pair_key(row)) for row in batch
        ]
        new_pair_counts = Counter(
            pair for pair in map(get_pair_key, batch) if pair not in fold_by_pair
        )
        fold_by_pair |= greedy_folds(
            new_pair_counts, 3, [assigned_folds.count(fold) for fold in (1, 2, 3)]
        )
        expected += [
            (
                r[0],
                fold_by_pair[get_pair_key(r)],
                extension,
                get_pair_key(r) in new_pair_counts,
            )
            for r in batch
        ]

    def fail_append(_):
        raise OSError("disk lost")

    store = PairFoldStore(spark, str(tmp_path), "row_no")
    store.create_if_absent(frame(spark, batches[0], EXPERIMENT_SCHEMA), 3)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store.rows, "append", fail_append)
        store.extend(frame(spark, batches[1], EXPERIMENT_SCHEMA))
    for incoming_rows in (batches[1], rows + batches[2], rows):
        store.extend(frame(spark, incoming_rows, EXPERIMENT_SCHEMA))
    assert to_multiset(
        store.rows.read().select("row_no", "fold", "extension", "new_pair")
    ) == to_multiset(expected)
    assert to_multiset(store.pairs.read().drop("extension")) == to_multiset(
        (*pair, f) for pair, f in fold_by_pair.items()
    )
