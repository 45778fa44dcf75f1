"""Tests for distances, plan ranking, formulary changes and the quality gate on synthetic data."""

import math
import random

import pytest

from caregrid.access.travel import compute_care_distance
from caregrid.coverage.changes import detect_formulary_changes
from caregrid.coverage.finder import find_best_plans
from caregrid.errors import QualityError
from caregrid.operators.proximity import find_nearest, find_pairs_within_radius
from caregrid.plans.queries import source_quality_gate
from tests.support import get_physical_plan, raw, rows, table, write_landing_tables

POINTS_SCHEMA = "point int, lat double, lon double"
KM_PER_DEGREE = 6371 * math.pi / 180


def great_circle_km(a, b):
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)


def test_grid_join_matches_brute_force_near_pole_and_antimeridian(scattered):
    rng = random.Random(1)

    def generate_points(count):
        polar = [(rng.uniform(86, 90), rng.uniform(-180, 180)) for _ in range(count)]
        antimeridian = [
            (rng.uniform(-4, 4), rng.uniform(-4, 4) % 360 - 180) for _ in range(count)
        ]
        return polar + antimeridian

    origins = [*generate_points(60), (-60.0, 0.0)]
    targets = generate_points(30)
    indexed_points = (
        [(n, *point) for n, point in enumerate(side)] for side in (origins, targets)
    )
    tables = [table(scattered, POINTS_SCHEMA, points) for points in indexed_points]
    distances_km = [[great_circle_km(a, b) for b in targets] for a in origins]

    pairs = find_pairs_within_radius(*tables, 200)
    assert "Cartesian" not in get_physical_plan(
        pairs
    ) and "NestedLoop" not in get_physical_plan(pairs)
    expected = [
        (i, j)
        for i, row in enumerate(distances_km)
        for j, distance in enumerate(row)
        if distance <= 200
    ]
    assert rows(pairs, "origin target") == expected
    assert rows(find_nearest(*tables), "point target distance_km") == [
        (i, row.index(min(row)), pytest.approx(min(row)))
        for i, row in enumerate(distances_km)
    ]


def test_care_distance_prefers_same_county_and_deduplicates_site_ids(spark):
    counties = table(
        spark,
        "fips string, state_code string, lat double, lon double",
        [
            ("1", "TX", 0.0, 0.5),
            ("2", None, 0.0, 0.5),
            ("3", "TX", 0.0, 0.0),
            ("4", "TX", 0.0, -0.5),
            ("5", "CT", 0.0, 0.0),
            ("6", "TX", 91.0, 0.0),
        ],
    )
    site_rows = [
        ("p", "1"),
        ("p", "2"),
        ("q", "2"),
        (None, "4"),
        ("r", "5"),
        ("s", "6"),
    ]
    sites = table(spark, "site_id string, fips string", site_rows)
    distances_df = compute_care_distance(
        counties, sites.selectExpr("'trial' AS care_kind", "*")
    )
    assert rows(distances_df.filter("care_kind = 'trial'").drop("care_kind")) == [
        ("1", "1", 0.0, 2),
        ("2", "2", 0.0, 2),
        ("3", "1", pytest.approx(KM_PER_DEGREE / 2), 2),
        ("4", "4", 0.0, 0),
    ]
    non_trial_rows = rows(
        distances_df.filter("care_kind != 'trial'"), "nearest_fips distance_km n_within"
    )
    assert non_trial_rows == [(None, None, 0)] * 8


def test_changes_compare_against_previous_version_listing_the_product(spark):
    columns = "formulary_id rxcui ndc formulary_version tier_level_value prior_authorization_yn"
    history = [
        ("2", "3", "N"),
        ("2", "2", "N"),
        ("10", "3", "N"),
        ("11", "3.0", "N"),
        ("12", "1", "Y"),
        ("13", "NA", "Y"),
        ("14", None, "N"),
        ("x", "7", "Y"),
    ]
    product_rows = [("f", "1", ndc, *terms) for terms in history for ndc in ("a", " ")]
    plans = table(spark, "formulary_id string", [["f"], ["f"], ["g"]])
    changes = detect_formulary_changes(
        raw(spark, "products", columns, product_rows), plans
    )
    assert rows(changes, "version_no old_version direction n_plans") == [
        (10, 2, "tighter", 2),
        (12, 11, "mixed", 2),
        (13, 12, "unclear", 2),
        (14, 13, "looser", 2),
    ]


def test_plans_rank_by_covered_count_then_unrestricted_count_then_premium(spark):
    products = raw(
        spark,
        "products",
        "formulary_id rxcui tier_level_value step_therapy_yn",
        [
            ("both", "1", "1", "Y"),
            ("both", "2", "1", "Y"),
            ("free", "1", "2", "N"),
            ("tied", "1", "1", "Y"),
            ("none", "3", "1", "N"),
        ],
    )
    plan_rows = [
        ("A_1_0", "both", None, "N"),
        ("B_1_0", "both", 9.0, "Y"),
        ("C_1_0", "free", 5.0, "N"),
        ("D_1_0", "tied", 0.0, "N"),
        ("E_1_0", "none", 0.0, "N"),
    ]
    schema = (
        "plan_key string, formulary_id string, premium double, suppressed_yn string"
    )
    plans = table(spark, schema, plan_rows).selectExpr("*", "'PDP' AS plan_type")
    columns = "contract_id plan_id segment_id coverage_level tier days_supply"
    copays = [(contract, "1", "0", "1", "1", "1", "1", "4") for contract in "ABCD"]
    costs = raw(spark, "costs", f"{columns} cost_type_pref cost_amt_pref", copays)
    basket_rows = [
        ("pair", "1"),
        ("pair", "2"),
        ("pair", "2"),
        ("solo", "3"),
        ("unlisted", "9"),
    ]
    baskets = table(spark, "basket string, rxcui string", basket_rows)

    county_plans = plans.selectExpr("'01001' AS fips", "plan_key")
    best_plans = find_best_plans(baskets, products, plans, county_plans, costs, size=3)
    assert rows(
        best_plans,
        "basket rank_no plan_key n_covered n_unrestricted n_copay copay_total",
    ) == [
        ("pair", 1, "B_1_0", 2, 0, 0, None),
        ("pair", 2, "A_1_0", 2, 0, 2, 8.0),
        ("pair", 3, "C_1_0", 1, 1, 0, None),
        ("solo", 1, "E_1_0", 1, 1, 0, None),
    ]


def test_quality_gate_applies_per_column_thresholds_and_fails_strict_run(
    spark, tmp_path
):
    folder = write_landing_tables(
        tmp_path,
        {
            "clinicians": (
                "npi pri_spec state_code zip_code",
                [
                    ("1", "junk", "TX", "750011234"),
                    ("2", " ", "TX", " 7500"),
                ],
            ),
            "overlap": ("zcta fips", [("75001", "48113"), ("75001", "48085")]),
        },
    )
    report = source_quality_gate(spark, folder, {"filled.clinicians.pri_spec": 0.5})
    assert rows(report.filter("n_failed > 0").drop("source_name")) == [
        ("filled", "pri_spec", 2, 1, 0.5, 0.5, True),
        ("joined", "zip_code", 2, 1, 0.5, 0.1, False),
    ]
    with pytest.raises(QualityError, match="joined.clinicians.zip_code"):
        source_quality_gate(spark, folder, strict=True)
