"""Tests comparing estimates, models and clusters against exact values and baselines."""

import bisect

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from caregrid.access import peers, services
from caregrid.coverage import prior_auth, reach
from caregrid.coverage import queries as coverage
from caregrid.coverage.listings import clean_products
from caregrid.coverage.model import CoverageModel
from caregrid.sources.tables import LandedTables
from tests.support import raw, rows, table


def test_drug_reach_handles_large_overlapping_and_unused_formularies(spark):
    plans = spark.range(90_000).selectExpr(
        "string(id) plan_key",
        "string(id div 2) contract_id",
        "string(id % 2) formulary_id",
    )
    service_area = plans.selectExpr(
        "plan_key", "string(int(plan_key) % 3001) AS county_code"
    )
    products = raw(
        spark, "products", "formulary_id rxcui", [("0", "a"), ("1", "a"), ("9", "b")]
    )
    covered, uncovered = rows(
        reach.compute_drug_reach(clean_products(products), plans, service_area)
    )
    assert covered == ("a", 90_000, 45_000, 3_001)
    assert uncovered == ("b", 0, 0, 0)


def test_payment_quantiles_are_observed_values_within_rank_tolerance(spark):
    samples = np.random.default_rng(1).lognormal(size=20_000)
    amounts = {"many": sorted(samples.tolist()), "one": [5.0]}
    values = [(code, str(amount)) for code in amounts for amount in amounts[code]]
    services_df = raw(
        spark, "services", "hcpcs_cd avg_mdcr_pymt_amt", [*values, ("none", "*")]
    )
    actual = rows(services.compute_payment_quantiles(services_df.repartition(7)))
    assert [row[:2] for row in actual] == [("many", 20_000), ("one", 1)]
    for code, n_rows, *estimates in actual:
        for quantile, estimate in zip(services.QUANTILES.values(), estimates):
            rank = bisect.bisect_right(amounts[code], estimate)
            assert amounts[code][rank - 1] == estimate
            assert abs(rank - quantile * n_rows) <= 0.005 * n_rows + 1


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables", "awkward_tables"])
def test_prior_auth_model_beats_per_drug_baseline_on_held_out_formularies(
    spark, request, tables
):
    predictions = coverage.prior_auth_model(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    held_out = predictions[predictions.held_out]
    training = predictions[~predictions.held_out]
    baseline = held_out.rxcui.map(training.groupby("rxcui").pa.mean()).fillna(
        training.pa.mean()
    )
    assert predictions.pa_probability.between(0, 1).all()
    brier_score = ((held_out.pa_probability - held_out.pa) ** 2).mean()
    assert brier_score < ((baseline - held_out.pa) ** 2).mean()


def test_held_out_labels_affect_strictness_without_leaking_into_predictions(
    spark, small_tables
):
    model = CoverageModel(spark, LandedTables(spark, small_tables))
    model.pin("listings", "formulary_stats")
    held_out_id = model.formulary_stats.where("formulary_idx = 4").first().formulary_id
    relabelled_df = model.listings.withColumn(
        "pa", col("pa") | (col("formulary_id") == held_out_id)
    )
    before, after = (
        prior_auth.predict_prior_auth(listings, model.formulary_stats)
        for listings in (model.listings, relabelled_df)
    )
    columns = "formulary_id rxcui pa_probability"
    probabilities = [[row[2] for row in rows(df, columns)] for df in (before, after)]
    assert probabilities[1] == pytest.approx(probabilities[0], abs=1e-12)
    strictest = (
        prior_auth.compute_formulary_strictness(after).orderBy(desc("z_score")).first()
    )
    assert strictest.formulary_id == held_out_id and strictest.z_score > 10


def test_peer_groups_converge_and_beat_median_split_baseline(spark):
    metrics = np.random.default_rng(2).integers(0, 9, size=(600, 5)).astype(float)
    values = [(f"u{n:03d}", *row) for n, row in enumerate(metrics.tolist())]
    schema = ", ".join(
        ["unit_id string", *(f"{name} double" for name in peers.PEER_METRICS)]
    )
    scores = table(spark, schema, [*values, ("incomplete", 1.0, None, 1.0, 1.0, 1.0)])
    result = (
        peers.assign_peer_groups(scores).toPandas().set_index("unit_id").sort_index()
    )

    points = scores.toPandas().set_index("unit_id").dropna().sort_index().rank(pct=True)
    centroids = points.groupby(result.peer_group).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(600), centroids.index.get_indexer(result.peer_group)
    ]
    assert set(result.peer_group) <= set(range(8))
    assert result.distance.tolist() == pytest.approx(assigned_distances.tolist())
    assert (
        result.group_size == result.groupby("peer_group").distance.transform("size")
    ).all()
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    median_splits = points.groupby(
        [points[name] > 0.5 for name in peers.PEER_METRICS[:3]]
    )
    assert (assigned_distances**2).sum() <= (
        (points - median_splits.transform("mean")) ** 2
    ).to_numpy().sum()
