"""Tests for store read consistency after appends, overwrites and failed writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallybook.sources.local_rows import create_local_df
from tallybook.sources.store import Store
from tests.support import collect_sorted_rows, collect_sorted_values


@pytest.fixture
def names(spark):
    """Return a factory that builds a client DataFrame from row specs such as "a1" (client a, batch 1)."""
    return lambda *row_specs: create_local_df(
        spark, map(tuple, row_specs), "full_name string, batch_id string"
    )


def stored(store, batch_ids=None):
    return "".join(
        collect_sorted_values(
            Store(store.spark, store.root).read("clients", batch_ids), "full_name"
        )
    )


def test_empty_store_has_only_main_tables(store):
    assert store.read("invoices").isEmpty()
    with pytest.raises(FileNotFoundError):
        store.read("nothing")


def test_append_resolves_columns_by_name(spark, store):
    store.append(
        "clients",
        create_local_df(spark, [(7, "Ann")], "client_id bigint, full_name string"),
        ["1"],
    )
    assert collect_sorted_rows(
        store.read("clients"), "full_name", "client_id", "city", "batch_id"
    ) == [("Ann", 7, None, "1")]


def test_append_rejects_column_type_mismatch(spark, store):
    with pytest.raises(TypeError, match="client_id"):
        store.append(
            "clients", create_local_df(spark, [("7",)], "client_id string"), ["1"]
        )


def test_replacing_batch_preserves_other_batches_from_same_write(store, names):
    store.append("clients", names("a1", "b2"), ["1", "2"])
    store.append("clients", names("c1"), ["1"])
    assert (stored(store), stored(store, ["1"])) == ("abc", "ac")
    store.replace_batches("clients", names("d1"), ["1"])
    assert (stored(store), stored(store, ["1"]), stored(store, ["2"])) == (
        "bd",
        "d",
        "b",
    )
    store.replace_batches("clients", names(), ["2"])
    assert (stored(store), store.batches("clients")) == ("d", {"1", "2"})


def test_multi_table_write_replaces_batch_even_when_table_receives_no_rows(
    store, names
):
    def replace_and_read(target_table_expr):
        store.replace_batches_of(
            ["clients", "others"],
            names("a1", "b1").withColumn("table", target_table_expr),
            ["1"],
        )
        return stored(store), collect_sorted_values(store.read("others"), "full_name")

    assert replace_and_read(F.expr("if(full_name = 'a', 'clients', 'others')")) == (
        "a",
        ["b"],
    )
    assert replace_and_read(F.lit("clients")) == ("ab", [])


def test_update_rewrites_only_target_batches(store, names):
    def uppercase_names(df):
        return df.withColumn("full_name", F.upper("full_name"))

    store.append("clients", names("a1", "b2", "c3"), ["1", "2", "3"])
    store.update("clients", uppercase_names, ["1"])
    assert (stored(store), store.last_written("clients").count()) == ("Abc", 1)
    store.update("clients", uppercase_names, [None])
    assert stored(store) == "ABC"


def test_multi_batch_append_requires_batch_id_column(store, names):
    with pytest.raises(ValueError, match="batch_id"):
        store.append("clients", names("a1").drop("batch_id"), ["1", "2"])


def test_writes_to_cloned_and_source_stores_are_isolated(spark, tmp_path, store, names):
    store.append("clients", names("a1", "b2"), ["1", "2"])
    store.replace_batches("clients", names("c1"), ["1"])
    clone = Store.copy_of(spark, str(tmp_path / "copy"), {"clients": store})
    clone.replace_batches("clients", names("d2"), ["2"])
    store.append("clients", names("e3"), ["3"])
    assert (stored(store), stored(clone), stored(clone, ["1"])) == ("bce", "cd", "c")


def test_rewrite_preserves_batch_ids(store, names):
    store.append("clients", names("a1", "b2"), ["1", "2"])
    store.rewrite(
        "clients", store.read("clients").withColumn("full_name", F.upper("full_name"))
    )
    store.replace_batches("clients", names("c1"), ["1"])
    assert (stored(store), len(store.folders_in_use("clients"))) == ("Bc", 2)


def test_reads_have_snapshot_isolation(store, names):
    store.append("clients", names("a1"), ["1"])
    snapshot_df = store.read("clients")
    store.rewrite("clients", names("b1"))
    assert collect_sorted_values(snapshot_df, "full_name") == ["a"]


def test_failed_and_uncommitted_writes_are_not_visible(store, names):
    store.append("clients", names("a1"), ["1"])
    with pytest.raises(Exception, match="lost"):
        store.rewrite(
            "clients",
            store.read("clients").withColumn(
                "city", F.raise_error("lost").cast("string")
            ),
        )
    names("x2").write.parquet(f"{store.root}/clients/0000000007-unfinished")
    assert stored(store) == "a"
    store.append("clients", names("b2"), ["2"])
    assert stored(store) == "ab"


def test_clone_does_not_modify_source_files(spark, tmp_path, names):
    source_dir = tmp_path / "original"
    names("a1").drop("batch_id").write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    clone = Store.copy_of(spark, str(tmp_path / "copy"), {"clients": str(source_dir)})
    clone.replace_batches("clients", names("b1"), ["1"])
    assert (stored(clone), stored(clone, ["1"])) == ("ab", "b")
    clone.rewrite("clients", names("c1"))
    assert stored(clone) == "c"
    assert original_contents == {
        path: Path(path).read_bytes() for path in source_dir.iterdir()
    }
