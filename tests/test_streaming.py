"""Test streaming jobs with late-arriving rows, restarts between batches, and replayed batches."""

from datetime import date

import pytest

from caregrid import cli
from caregrid.access.model import AccessModel
from caregrid.coverage.listings import formulary_drug
from caregrid.errors import MissingInputError
from caregrid.sources.store import TableStore
from caregrid.sources.tables import LandedTables, stream_input
from caregrid.streaming import listings, payments, trials, utilization, versions
from caregrid.streaming.live_table import LiveTable
from tests.support import raw, recorded_plans, rows, create_pages_df, make_study, table


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, f"{tmp_path}/tables")


@pytest.fixture
def deliver(spark, tmp_path, store):
    """Append rows to the inbox, then run a job from its checkpoint over all available input."""

    def append_and_run(job, input_name, batch_df):
        batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        writer = job(stream_input(spark, input_name, f"{tmp_path}/inbox"), store)
        writer.trigger(availableNow=True).start().awaitTermination()

    return append_and_run


def delete_checkpoint_commit(tmp_path, batch_id):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    (commits_dir,) = tmp_path.glob("tables/progress/*/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def test_live_table_upsert_keeps_latest_row_per_key(spark, store):
    live_table = LiveTable(store, "things", ["key"], buckets=1)
    with pytest.raises(MissingInputError):
        live_table.read()
    batches = [[], [("a", 0), ("b", 0)], [("b", 1)], [("c", 2)], [("a", None)], []]
    for batch_id, changes in enumerate(batches):
        live_table.upsert(table(spark, "key string, value int", changes), batch_id)
    assert rows(live_table.read()) == [("a", None), ("b", 1), ("c", 2)]
    assert [version.rows for version in store.versions("things")] == [0, 3, 3, 2, 2, 0]


def test_upsert_rewrites_only_affected_bucket_and_read_avoids_shuffle(spark, store):
    live_table = LiveTable(store, "things", ["key"], buckets=4)
    live_table.upsert(
        table(spark, "key string, value int", [(str(n), 0) for n in range(100)]), 0
    )
    reopened_table = LiveTable(store, "things", ["key"], buckets=99)
    for batch_id in (1, 2):
        reopened_table.upsert(
            table(spark, "key string, value int", [("7", 1)]), batch_id
        )

    latest_version, _, first_version = store.versions("things")
    (bucket,) = store.buckets_of(latest_version)
    assert (
        1
        < latest_version.rows
        == store.load_buckets(first_version, [bucket]).count()
        < 50
    )
    with recorded_plans(spark) as query_plans:
        assert rows(live_table.read()) == sorted(
            (str(n), int(n == 7)) for n in range(100)
        )
    assert "Exchange" not in "".join(query_plans)
    assert not any("v000002" in path for path in live_table.read().inputFiles())


def test_failed_merge_leaves_table_unchanged(spark, store):
    live_table = LiveTable(store, "things", ["key"])
    batch_df = table(spark, "key string", [["a"]])
    live_table.upsert(batch_df, 0)
    with pytest.raises(Exception, match="stopped"):
        live_table.merge(
            batch_df, 1, lambda df, _: df.where("raise_error(key || 'stopped') IS NULL")
        )
    assert (rows(live_table.read()), live_table.last_batch()) == ([("a",)], 0)


def test_uses_rocksdb_state_store_on_default_session(plain, tmp_path):
    raw(plain, "products", "formulary_id rxcui", [("f", "1")]).write.parquet(
        f"{tmp_path}/inbox"
    )
    stream_df = stream_input(plain, "products", f"{tmp_path}/inbox")
    writer = listings.maintain_listings(
        stream_df, TableStore(plain, f"{tmp_path}/tables")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    (offsets_file,) = tmp_path.glob("tables/progress/*/offsets/0")
    assert "RocksDBStateStoreProvider" in offsets_file.read_text()


def test_streaming_listings_match_batch_aggregation(spark, store, deliver, tmp_path):
    columns = "formulary_id rxcui ndc tier_level_value step_therapy_yn"
    batches = [
        [("f", "1", "a", "2", "N"), ("f", "2", None, None, None)],
        [("f", "1", "a", "2", "Y")],
        [("f", "1", "b", "5", "N")] * 3,
    ]
    for batch_id, batch in enumerate(batches):
        deliver(
            listings.maintain_listings,
            "products",
            raw(spark, "products", columns, batch),
        )
        if batch_id == 1:
            delete_checkpoint_commit(tmp_path, batch_id)
    actual_df = listings.get_listing_table(store).read()
    assert rows(actual_df, "rxcui tier ndc_count") == [("1", 5, 2), ("2", None, 0)]
    assert rows(actual_df) == rows(
        formulary_drug(raw(spark, "products", columns, sum(batches, [])))
    )


def test_counts_distinct_providers_across_batches(spark, store, deliver):
    zip_lookup_df = table(
        spark, "zcta string, unit_id string", [("1", "u"), ("2", None)]
    )
    columns = "rndrng_npi rndrng_prvdr_zip5 hcpcs_cd tot_srvcs"
    batches = [
        [("p", "1", "67028", "1.5")] * 2
        + [("p", "2", "67028", "9"), ("p", "1", "other", "9")],
        [("p", "1", "67028", "1"), ("q", "1", "67028", "*"), ("q", "1", "J0178", None)],
    ]
    for batch in batches:
        deliver(
            lambda df, table_store: utilization.maintain_utilization(
                df, zip_lookup_df, table_store
            ),
            "services",
            raw(spark, "services", columns, batch),
        )
    assert rows(utilization.get_utilization_table(store).read()) == [
        ("u", "67028", 4, 4.0, 2),
        ("u", "J0178", 1, 0.0, 1),
    ]


def test_cli_stream_processes_available_input(spark, store, small_tables, tmp_path):
    model = AccessModel(spark, LandedTables(spark, small_tables))
    model.raw("services").write.parquet(f"{tmp_path}/inbox")
    command = ["stream", "utilization", f"{tmp_path}/inbox", store.folder.path]
    assert cli.main(command) == 1
    assert cli.main([*command, "--tables", small_tables]) == 0
    actual_rows = rows(
        utilization.get_utilization_table(store).read(), "unit_id hcpcs n_rows"
    )
    assert actual_rows == rows(model.services.groupBy("unit_id", "hcpcs").count())


def test_study_from_earlier_page_replaces_all_its_sites(spark, store, deliver):
    site = {"country": "United States"}

    def ingest_page(page_id, *studies):
        pages_df = create_pages_df(
            spark, "studies", {page_id: {"studies": studies}, -page_id: "<html>"}
        )
        deliver(trials.maintain_studies, "pages", pages_df)
        return rows(trials.read_current_trial_sites(store), "nct_id site_no page_id")

    initial_sites = ingest_page(
        5,
        make_study("A", "RECRUITING", site, site),
        make_study("B", "RECRUITING", site),
    )
    assert initial_sites == [("A", 1, 5), ("A", 2, 5), ("B", 1, 5)]
    assert ingest_page(9, make_study("A", "RECRUITING")) == initial_sites
    assert ingest_page(
        2, make_study("A", "RECRUITING", site), make_study("B", "RECRUITING")
    ) == [("A", 1, 2)]


def test_earlier_page_updates_payment_month_and_replay_is_idempotent(
    spark, store, deliver, tmp_path
):
    def ingest_page(page_id, *records):
        results = [
            {
                "record_id": record_id,
                "covered_recipient_specialty_1": "Physicians|Ophthalmology",
                "recipient_state": "TX",
                "date_of_payment": payment_date,
                "total_amount_of_payment_usdollars": amount,
            }
            for record_id, payment_date, amount in records
        ]
        pages_df = create_pages_df(spark, "payments", {page_id: {"results": results}})
        deliver(payments.maintain_monthly_payments, "pages", pages_df)
        return rows(
            payments.monthly_payments(store), "month_start n_payments total_amount"
        )

    january, may, june = (date(2025, month, 1) for month in (1, 5, 6))
    initial_records = [
        ("a", "05/31/2025", "0.1"),
        ("b", "05/01/2025", "0.2"),
        ("c", "06/01/2025", "1e30"),
    ]
    assert ingest_page(5, *initial_records, (" ", "05/01/2025", "9")) == [
        (may, 2, 0.3),
        (june, 1, 1e30),
    ]
    updated_totals = ingest_page(2, ("a", "01/15/2025", "junk"), ("c", "6/1/2025", "1"))
    assert updated_totals == [(january, 1, 0.0), (may, 1, 0.2)]
    delete_checkpoint_commit(tmp_path, 1)
    with recorded_plans(spark) as query_plans:
        assert ingest_page(7, *initial_records) == updated_totals
    assert "FlatMapGroupsInPandasWithState" in "".join(query_plans)
    assert store.folder.names() == ["monthly_payments", "progress"]
    # The replayed batch must have persisted its state, or this would replace the wrong version.
    assert ingest_page(1, ("a", "05/02/2025", "1")) == [(may, 2, 1.2)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0)])
def test_version_merge_is_independent_of_delivery_order(spark, store, order):
    columns = "formulary_id rxcui ndc formulary_version tier_level_value prior_authorization_yn"
    deliveries = [
        [
            ("f", "1", "a", "9", "1", "Y"),
            ("f", "1", "b", None, "2", "Y"),
            ("f", "1", " ", "1", "1", "N"),
        ],
        [("f", "1", "a", "10", "4", "N"), ("f", "1", "c", "1", "NA", "N")],
        [("f", "1", "a", "10", "3", "N"), ("f", "1", "a", "10", None, "N")],
    ]
    for batch_id in order:
        versions.merge_delivery(
            raw(spark, "products", columns, deliveries[batch_id]), store, batch_id
        )
    assert rows(versions.get_product_table(store).read(), "ndc version_no tier pa") == [
        ("a", 10, 3, False),
        ("b", 0, 2, True),
        ("c", 1, None, False),
    ]
    assert rows(store.read("set_aside/0"), "ndc") == [(" ",)]
