"""Tests that shuffles, file sizes and task memory stay small as tables grow."""

import gzip
import json
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from caregrid.coverage.changes import detect_formulary_changes
from caregrid.coverage.documents import formulary_documents, flatten_formulary_documents
from caregrid.coverage.listings import formulary_drug
from caregrid.coverage.model import CoverageModel
from caregrid.operators import skew
from caregrid.operators.documents import assemble_documents
from caregrid.operators.quality import unique_key_report
from caregrid.sources.store import JsonStore, TableStore
from caregrid.sources.tables import stream_input
from caregrid.streaming import live_table, payments, versions
from caregrid.streaming.listings import get_listing_table, maintain_listings
from tests.support import (
    get_physical_plan,
    raw,
    recorded_plans,
    rows,
    create_pages_df,
    table,
)


def shuffles(plan):
    """Count the shuffles executed in a recorded plan, ignoring the initial AQE plan."""
    return len(re.findall(r"\bExchange \(", plan.partition("== Initial Plan ==")[0]))


def test_large_document_set_is_shuffled_once_and_written_as_gzip_json(spark, tmp_path):
    key = (col("id") % 6).cast("string").alias("key")
    note = lit(None).cast("string")
    entries_df = spark.range(60_000).select(key, "id", note.alias("note"))
    documents = assemble_documents(
        spark.range(6).select(key), "key", {"entries": entries_df}
    )
    store = JsonStore(spark, str(tmp_path))
    with recorded_plans(spark) as plans:
        store.write_documents("all", documents)
    store.release(["all"])
    assert sum(map(shuffles, plans)) == 1
    assert store.current("all").notes["compression"] == "gzip"

    files = sorted(tmp_path.glob("all/v000001/bucket=*/part-*"))
    text = b"".join(gzip.decompress(path.read_bytes()) for path in files)
    assert sum(path.stat().st_size for path in files) * 5 < len(text)
    stored = [
        entry for line in text.splitlines() for entry in json.loads(line)["entries"]
    ]
    assert sorted(stored, key=lambda e: e["id"]) == [
        {"id": n, "note": None} for n in range(60_000)
    ]
    document_df = store.document("all", "3")
    assert rows(document_df.select("part", F.size("entries"))) == [(0, 0), (1, 10_000)]


@pytest.fixture
def products(spark, monkeypatch):
    """Forty formularies, each with two versions of one product. Sets TASK_ROWS to 4."""
    monkeypatch.setattr(skew, "TASK_ROWS", 4)
    values = [
        (f"{n:02d}", "1", "a", version, version) for n in range(40) for version in "12"
    ]
    columns = "formulary_id rxcui ndc formulary_version tier_level_value"
    return raw(spark, "products", columns, values)


def test_listings_partition_count_scales_with_product_count(products):
    listings_df = formulary_drug(products)
    assert listings_df.rdd.getNumPartitions() == 20
    assert rows(listings_df, "tier tier_max ndc_count") == [(1, 2, 1)] * 40


def test_ordered_listings_are_range_partitioned_by_formulary(products):
    listings_df = formulary_drug(products, in_order=True)
    partition_ids_df = listings_df.select("formulary_id", spark_partition_id())
    assert rows(partition_ids_df) == [(f"{n:02d}", n // 2) for n in range(40)]
    assert rows(listings_df) == rows(formulary_drug(products))


def test_pinned_listings_support_column_pruning(spark, products):
    model = CoverageModel(spark, SimpleNamespace(read=lambda _: products)).pin(
        "listings"
    )
    assert "ReadSchema: struct<rxcui:string>" in get_physical_plan(
        model.listings.select("rxcui")
    )
    assert rows(model.listings) == rows(formulary_drug(products))


def merges(plans):
    """Return the recorded plans that write the union of existing and new rows."""
    return [plan for plan in plans if "Union" in plan and "WriteFiles" in plan]


def test_merge_shuffles_only_incoming_batch(spark, products, tmp_path):
    store = TableStore(spark, f"{tmp_path}/it's [1]")
    versions.merge_delivery(products.filter("formulary_version = '2'"), store, 0)
    with recorded_plans(spark) as plans:
        versions.merge_delivery(products, store, 1)
    assert list(map(shuffles, merges(plans))) == [1]
    assert "Bucketed: true" in merges(plans)[0]
    assert (
        rows(versions.get_product_table(store).read(), "version_no tier")
        == [(2, 2)] * 40
    )
    assert not spark.catalog.listTables(pattern="caregrid_*")


def test_live_table_bucket_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live_table, "BUCKET_ROWS", 1)
    store = TableStore(spark, str(tmp_path))
    target = live_table.LiveTable(store, "things", ["key", "n"])
    first = [("a", 0, 0), ("z", 0, 0)]
    second = [(key, n, 1) for key in "ab" for n in range(64)]
    for batch_id, batch in enumerate([first, second]):
        target.upsert(table(spark, "key string, n int, value int", batch), batch_id)
    assert [version.notes["buckets"] for version in store.versions("things")] == [
        130,
        16,
    ]
    assert rows(target.read()) == [*second, ("z", 0, 0)]


def run_stream_and_get_state_metrics(job, input_name, batch_df, base_dir):
    """Append rows to the stream's input, run the job and return its last batch's state metrics."""
    spark = batch_df.sparkSession
    batch_df.write.mode("append").parquet(f"{base_dir}/inbox")
    writer = job(
        stream_input(spark, input_name, f"{base_dir}/inbox"),
        TableStore(spark, str(base_dir)),
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query.lastProgress.stateOperators


def test_payment_deduplication_keeps_one_state_row_per_shard(
    spark, tmp_path, monkeypatch
):
    def make_page(ids, amount):
        # These payments are synthetic test data.
        payment = {
            "covered_recipient_specialty_1": "Ophthalmology",
            "recipient_state": "TX",
            "date_of_payment": "05/01/2025",
            "total_amount_of_payment_usdollars": amount,
        }
        return [{"record_id": str(n), **payment} for n in ids]

    monkeypatch.setattr(payments, "_SHARDS", 2)
    base_page = make_page(range(100), "1")
    for pages in (
        {5: base_page, 6: make_page(range(50), "7")},
        {2: make_page(range(90, 110), "2"), 5: base_page},
    ):
        batch_df = create_pages_df(spark, "payments", pages)
        (state,) = run_stream_and_get_state_metrics(
            payments.maintain_monthly_payments, "pages", batch_df, tmp_path
        )
        assert state.numRowsUpdated == 2
    totals_df = payments.monthly_payments(TableStore(spark, str(tmp_path)))
    assert rows(totals_df, "n_payments total_amount") == [(110, 130.0)]


def test_formulary_documents_join_drug_names_after_shuffle(spark):
    products_df = raw(
        spark, "products", "formulary_id rxcui", [("f", drug) for drug in "123"]
    )
    schema = "rxcui string, drug_name string, tty string, brand_generic string, origin string"
    names_df = table(spark, schema, [("1", "b", "", "", ""), ("2", "a", "", "", "")])
    headers_df = table(spark, "formulary_id string", [["f"]])
    documents_df = formulary_documents(
        headers_df, formulary_drug(products_df).checkpoint(), names_df
    ).rows
    _, pre_shuffle_plan = get_physical_plan(documents_df).split(
        "Exchange hashpartitioning"
    )
    assert "Join" not in pre_shuffle_plan
    assert rows(
        flatten_formulary_documents(documents_df), "row_no rxcui drug_name"
    ) == [
        (1, "3", "(unknown)"),
        (2, "2", "a"),
        (3, "1", "b"),
    ]


def test_streaming_listings_use_no_state_store(spark, tmp_path):
    columns = "formulary_id rxcui ndc tier_level_value"
    batches = [
        [("f", "1", "a", "4")] * 2 + [("f", "1", None, "3"), ("f", "2", "a", None)],
        [("f", "1", "a", "3"), ("f", "1", "b", None), ("g", "1", "a", "6")],
    ]
    for batch in batches:
        batch_df = raw(spark, "products", columns, batch)
        assert (
            run_stream_and_get_state_metrics(
                maintain_listings, "products", batch_df, tmp_path
            )
            == []
        )
    stored_df = get_listing_table(TableStore(spark, str(tmp_path))).read()
    assert rows(stored_df, "tier tier_max ndc_count") == [
        (None, None, 1),
        (3, 4, 2),
        (6, 6, 1),
    ]
    assert rows(stored_df) == rows(
        formulary_drug(raw(spark, "products", columns, sum(batches, [])))
    )


def test_change_detection_uses_one_shuffle_with_bounded_partition_size(spark, products):
    changes_df = detect_formulary_changes(
        products, table(spark, "formulary_id string", [["00"]])
    )
    assert re.findall(
        r"hashpartitioning\(.*ndc#.*?(\d+)\), ", get_physical_plan(changes_df)
    ) == ["20"]
    assert rows(changes_df, "direction n_plans") == [("tighter", 0)] * 39 + [
        ("tighter", 1)
    ]


def test_unique_key_report_counts_keys_with_bounded_partition_size(spark, products):
    with recorded_plans(spark) as plans:
        report = rows(
            unique_key_report("products", products, ["formulary_id", "ndc"], 2)
        )
    assert report == [("products", 40, 40, 40, False, "00|a,01|a")]
    assert set(
        re.findall(r"Arguments: hashpartitioning\(.*?(\d+)\), ", "".join(plans))
    ) == {"20"}


@pytest.mark.parametrize(("size", "is_gathered"), [(12, True), (42, False)])
def test_only_documents_with_many_parts_use_distributed_sort(spark, size, is_gathered):
    lists = {
        "first": table(spark, "key string, n int", [("a", n) for n in range(4)]),
        "second": table(
            spark, "key string, n int", [("a", n) for n in range(size - 1, 3, -1)]
        ),
    }
    with recorded_plans(spark) as plans:
        parts_df = assemble_documents(
            table(spark, "key string", [["a"]]), "key", lists, 3
        ).rows
        actual = rows(
            parts_df.select("entry_offset", concat("first.n", "second.n").alias("all"))
        )
    assert actual == [(None, []), *((n, [n, n + 1, n + 2]) for n in range(0, size, 3))]
    assert ("rangepartitioning" not in "".join(plans)) == is_gathered
