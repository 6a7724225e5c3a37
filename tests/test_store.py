"""Tests for the table store and the shared scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error

from cliplake import session
from cliplake.sources.store import (
    CSV,
    ConcurrentChangeError,
    MissingTableError,
    TableStore,
)
from tests.support import get_scanned_folders, table, values

PARITY_PARTITION_EXPR = "id % 2"


def test_tables_are_committed_atomically(spark, store):
    with store.change() as txn:
        txn.replace("a", spark.range(2))
        txn.replace("b", txn["a"].union(spark.range(5, 6)))
        assert "a" not in store
    reopened = TableStore(spark, store.folder.path)
    assert (values(reopened["a"], "id"), values(reopened["b"], "id")) == (
        [0, 1],
        [0, 1, 5],
    )


def test_failed_transaction_preserves_previous_state(spark, store):
    with store.change() as txn:
        txn.replace("a", spark.range(2))
    with pytest.raises(Exception, match="boom"), store.change() as txn:
        txn.replace("a", spark.range(9))
        txn.set_mark("progress", 1)
        txn.replace(
            "b", spark.range(1).select(raise_error(lit("boom")).cast("int").alias("id"))
        )
    assert values(store["a"], "id") == [0, 1]
    assert "b" not in store and store.current().mark("progress") is None


def test_reader_keeps_its_version_when_table_is_overwritten_from_itself(spark, store):
    with store.change() as txn:
        txn.replace("a", spark.range(2))
    previous_version = store.current()
    with store.change() as txn:
        txn.replace("a", txn["a"].selectExpr("id + 10 AS id"))
    assert (values(previous_version["a"], "id"), values(store["a"], "id")) == (
        [0, 1],
        [10, 11],
    )


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentChangeError), store.change() as slow_txn:
        slow_txn.replace("a", spark.range(1))
        with TableStore(spark, store.folder.path).change() as fast_txn:
            fast_txn.replace("a", spark.range(2))
    assert store["a"].count() == 2


def test_concurrent_writes_to_different_tables_both_commit(spark, store):
    with store.change() as slow_txn:
        slow_txn.replace("a", spark.range(1))
        with TableStore(spark, store.folder.path).change() as fast_txn:
            fast_txn.replace("b", spark.range(2))
            fast_txn.set_mark("progress", 1)
    assert (
        store["a"].count(),
        store["b"].count(),
        store.current().mark("progress"),
    ) == (1, 2, 1)


def test_append_merges_schemas(spark, store):
    with store.change() as txn:
        txn.append("a", spark.range(1).selectExpr("id", "'kept' AS old"))
        txn.append("a", spark.range(1).selectExpr("'added' AS new", "7 AS id"))
    assert values(store["a"], "id", "old", "new") == [
        (0, "kept", None),
        (7, None, "added"),
    ]


def test_transactions_never_delete_folders(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    external_path = tmp_path / "a" / "write=0000000000-foreign"
    spark.range(1).write.parquet(str(external_path))
    with store.change() as txn:
        txn.adopt("a", "id long", f"{store.folder.path}/a/{external_path.name}")
    for _ in range(4):
        with store.change() as txn:
            txn.replace("a", txn["a"].selectExpr("id + 1 AS id"))
    assert values(store["a"], "id") == [4] and external_path.exists()
    assert len(store.folder.names("a")) == 5 and len(store.superseded_folders()) == 4


def test_partition_pruning_applies_across_writes_and_cloned_stores(
    spark, store, tmp_path
):
    with store.change() as txn:
        txn.append("a", spark.range(2))
        txn.append("a", spark.range(2, 4), expr(PARITY_PARTITION_EXPR))
    with TableStore(spark, str(tmp_path / "clone")).change() as clone_txn:
        clone_txn.clone(store.current())
        for start in (4, 6):
            clone_txn.append(
                "a", spark.range(start, start + 2), expr(PARITY_PARTITION_EXPR)
            )
    assert values(clone_txn.partitioned("a").filter("part IS NULL"), "id") == [0, 1]
    odd_df = clone_txn.partitioned("a").filter("part = '1'")
    assert values(odd_df, "id") == [3, 5, 7] and get_scanned_folders(odd_df) == set(
        clone_txn.folders("a", ["1"])
    )


def test_long_running_transaction_reads_its_starting_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.change() as txn:
        txn.replace("a", spark.range(1))
    with store.change() as long_txn:
        for size in (2, 3, 4):
            with store.change() as txn:
                txn.replace("a", spark.range(size))
        long_txn.replace("b", long_txn["a"])
    assert (store["a"].count(), store["b"].count()) == (4, 1)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_path = session.create_scratch_folder(spark, "outside")
    with session.scratch_scope(spark):
        [scoped_path] = session.run_concurrently(
            spark, lambda: session.create_scratch_folder(spark, "inside")
        )
    assert [
        Path(path.removeprefix("file:")).exists()
        for path in (unscoped_path, scoped_path)
    ] == [True, False]


def test_partitions_are_replaced_cleared_and_dropped_independently(spark, store):
    with store.change() as txn:
        txn.append("a", spark.range(4), expr(PARITY_PARTITION_EXPR))
        even_folders = txn.folders("a", ["0"])
        assert txn.replace_partitions(
            "a", spark.range(7, 8), expr(PARITY_PARTITION_EXPR)
        ) == ["1"]
        assert (
            values(txn["a"], "id") == [0, 2, 7]
            and txn.folders("a", ["0"]) == even_folders
        )
        txn.replace_partitions(
            "a", spark.range(0), expr(PARITY_PARTITION_EXPR), clear=["0"]
        )
        assert values(txn["a"], "id") == [7]
        txn.drop_partitions("a", ["1"])
    assert store["a"].dtypes == [("id", "bigint")] and store["a"].isEmpty()


def test_partition_names_support_special_characters(spark, store):
    names = ["a b", "x=1/y", "50%", "v[1]*{2}", "é:+"]
    with store.change() as txn:
        txn.append(
            "a",
            table(spark, "name string", *({"name": name} for name in names)),
            col("name"),
        )
    assert store.current().partitions("a") == sorted(names)
    assert [values(store.current().read("a", [name]), "name") for name in names] == [
        [name] for name in names
    ]


def test_csv_round_trip_preserves_values(spark, store):
    texts = [
        'say "hi", then',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "dos\r\nline\r",
        " pad\t",
        "#first",
        "é😀",
        '""',
    ]
    df = table(
        spark,
        "text string, tail string",
        *({"text": text, "tail": text} for text in texts),
    )
    with store.change() as txn:
        txn.replace("a", df, CSV)
    assert values(store["a"], "text", "tail") == [
        (text, text) for text in sorted(texts)
    ]


def test_empty_transaction_creates_no_version(store):
    with store.change():
        pass
    assert store.current().number == 0
    with pytest.raises(MissingTableError, match="videos"):
        store["videos"]


def test_superseded_folders_are_listed_but_not_deleted(spark, store):
    with store.change() as txn:
        txn.replace("a", spark.range(1))
        txn.append("b", spark.range(2), expr(PARITY_PARTITION_EXPR))
    first_version = store.current()
    with store.change() as txn:
        txn.replace("a", spark.range(2))
        txn.drop_partitions("b", ["1"])
        assert store.superseded_folders() == []
    assert store.superseded_folders() == first_version.folders(
        "a"
    ) + first_version.folders("b", ["1"])
    assert (first_version["a"].count(), first_version["b"].count()) == (1, 2)


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = session.materialize(spark.range(3), "numbers")
    shared_folder = Path(session.get_shared_folder(spark).removeprefix("file:"))
    assert values(materialized_df, "id") == [0, 1, 2]
    assert all(
        Path(file.removeprefix("file:")).is_relative_to(shared_folder)
        for file in materialized_df.inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert session.run_concurrently(spark, spark.range(3).count, lambda: "done") == [
        3,
        "done",
    ]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
