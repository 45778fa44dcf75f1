"""Tests for the table stores: overwrites, atomic writes and strict JSON output."""

import json
import math
import zlib
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, size, when

from caregrid.errors import CaregridError, MissingInputError
from caregrid.operators import lineage
from caregrid.operators.documents import assemble_documents
from caregrid.operators.lineage import new_scratch_folder, get_shared_folder
from caregrid.sources.store import JsonStore, JsonTables, TableStore
from tests.support import rows, table


def test_write_can_overwrite_its_source_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("numbers", spark.range(3))
    store.write("numbers", store.read("numbers").filter("id > 0"))
    assert rows(store.read("numbers")) == [(1,), (2,)]
    assert [version.rows for version in store.versions("numbers")] == [2, 3]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8, "stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        store.write("numbers", failing_df)
    with pytest.raises(MissingInputError, match="numbers"):
        store.read("numbers")

    store.write("numbers", spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        store.write("numbers", failing_df)
    assert rows(store.read("numbers")) == [(0,)]


@pytest.mark.parametrize("store_type", [TableStore, JsonTables])
def test_empty_table_preserves_schema(spark, tmp_path, store_type):
    empty_df = table(spark, "code string, sizes array<int>", [])
    store_type(spark, str(tmp_path)).write("nothing", empty_df)
    stored_df = store_type(spark, str(tmp_path)).read("nothing")
    assert (stored_df.dtypes, rows(stored_df)) == (empty_df.dtypes, [])


def test_documents_are_written_as_strict_json_bucketed_by_key(spark, tmp_path):
    rates = [("007", math.nan), ("7", 1.5), ("a/b", math.inf), ("", None)]
    tags_df = table(spark, "id string, tag string", [("7", "é")])
    store = JsonStore(spark, str(tmp_path))
    documents = assemble_documents(
        table(spark, "id string, rate double", rates), "id", {"tags": tags_df}
    )
    store.write_documents("things", documents, bucket_entries=2)
    assert store.release(["things"]) == {"things": 4}

    files = tmp_path.glob(f"things/v000001/bucket={zlib.crc32(b'007') % 3}/*.json")
    written = [
        json.loads(line)
        for path in files
        for line in path.read_text("utf-8").splitlines()
    ]
    header = {
        "id": "007",
        "part": 0,
        "n_parts": 0,
        "n_entries": {"tags": 0},
        "rate": None,
    }
    assert {**header, "entry_offset": None, "tags": []} in written
    document_df = store.document("things", "7")
    assert rows(document_df, "part rate tags.tag") == [(0, 1.5, []), (1, None, ["é"])]
    assert all(
        f"bucket={zlib.crc32(b'7') % 3}/" in path for path in document_df.inputFiles()
    )
    assert rows(store.document("things", "a/b"), "id rate") == [("a/b", None)]
    assert rows(store.document("things", "unknown")) == []


def test_small_and_large_documents_use_same_layout(spark, tmp_path):
    key = when(col("id") < 3, "tiny").otherwise("huge")
    entries_df = spark.range(120_003).select(key.alias("key"), "id")
    store = JsonStore(spark, str(tmp_path))
    store.write_documents(
        "all",
        assemble_documents(
            entries_df.select("key").distinct(), "key", {"ids": entries_df}
        ),
    )
    assert store.release(["all"]) == {"all": 2}
    assert store.current("all").notes["buckets"] == 3

    documents_df = store.documents(
        "all", table(spark, "any string", [("tiny",), ("huge",), (None,)] * 2)
    )
    assert rows(
        documents_df.withColumn("size", size("ids")),
        "key part n_parts n_entries.ids size",
    ) == [
        ("huge", 0, 3, 120_000, 0),
        ("huge", 1, None, None, 50_000),
        ("huge", 2, None, None, 50_000),
        ("huge", 3, None, None, 20_000),
        ("tiny", 0, 1, 3, 0),
        ("tiny", 1, None, None, 3),
    ]


def test_readers_see_only_released_versions(spark, tmp_path):
    store = JsonStore(spark, str(tmp_path))
    store.write("numbers", spark.range(1))
    with pytest.raises(MissingInputError, match="nothing has been released"):
        store.read("numbers")
    store.release(["numbers"])
    snapshot = store.pinned()
    store.write("numbers", spark.range(5, 6))
    assert rows(store.read("numbers")) == [(0,)]
    store.release(["numbers"])
    assert (rows(store.read("numbers")), rows(snapshot.read("numbers"))) == (
        [(5,)],
        [(0,)],
    )


def test_store_and_measure_returns_metric_and_preserves_session_config(plain):
    original_conf = plain.conf.getAll
    stored_df, total = lineage.store_and_measure(
        plain.range(4).repartition(2), "test", F.sum("id")
    )
    assert (rows(stored_df), total, plain.conf.getAll) == (
        [(0,), (1,), (2,), (3,)],
        6,
        original_conf,
    )


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = new_scratch_folder(spark, "run")
    second = new_scratch_folder(spark, "run")
    assert first != second and first.startswith(get_shared_folder(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in first


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(CaregridError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
