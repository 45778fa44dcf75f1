"""Tests for the coverage analyses, using small synthetic datasets."""

import random

import pytest
from pyspark.sql.functions import col, lit

from caregrid.coverage import (
    comparison,
    costs,
    counties,
    drugs,
    listings,
    plans,
    reach,
    search,
    status,
)
from tests.support import raw, rows, table

PLAN_KEY_COLUMNS = "contract_id plan_id segment_id"
RESTRICTION_FLAGS_SCHEMA = (
    "formulary_id string, rxcui string, pa boolean, st boolean, ql boolean"
)


class TestPlans:
    def test_aggregates_county_rows_to_one_row_per_plan(self, spark):
        plan_info = raw(
            spark,
            "plan_info",
            f"{PLAN_KEY_COLUMNS} plan_name premium plan_suppressed_yn",
            [
                ("H1", "001", "000", "Silver", "9.50", "N"),
                ("H1", "001", "000", "Gold", "10.00", "Y"),
                ("H1", "001", "000", None, None, None),
                ("h2", "001", "000", None, "NaN", None),
            ],
        )
        plan_dim = plans.plan_dim(plan_info)
        assert rows(plan_dim, "plan_key plan_type plan_name premium suppressed_yn") == [
            ("H1_001_000", "MA", "Gold", 10.0, "Y"),
            ("h2_001_000", "OTHER", None, None, None),
        ]

    def test_service_area_expands_regions_by_contract_type(self, spark):
        geo_columns = "county_code ma_region_code pdp_region_code"
        regions = [("a", " 7", "1"), ("b", "7 ", "7"), ("c", " ", "")]
        locator = raw(spark, "locator", geo_columns, regions)
        plan_info = raw(
            spark,
            "plan_info",
            f"{PLAN_KEY_COLUMNS} {geo_columns}",
            [
                ("H1", "1", "0", "unknown", "7", "7"),
                ("H2", "1", "0", " ", "7", "7"),
                ("R1", "1", "0", "c", "7", "1"),
                ("R1", "1", "0", "c", " 7", "1"),
                ("R2", "1", "0", "c", "07", "1"),
                ("R3", "1", "0", "c", " ", "1"),
                ("S1", "1", "0", "c", "1", "7"),
                ("E1", "1", "0", "a", "7", "7"),
            ],
        )
        assert rows(plans.service_area(plan_info, locator)) == [
            ("H1_1_0", "unknown"),
            ("R1_1_0", "a"),
            ("R1_1_0", "b"),
            ("S1_1_0", "b"),
        ]


@pytest.mark.parametrize("limit", [1_000, 2])
def test_product_rollup_is_identical_for_normal_and_oversized_formularies(spark, limit):
    columns = (
        "formulary_id rxcui ndc tier_level_value prior_authorization_yn quantity_limit_yn"
        " quantity_limit_amount quantity_limit_days"
    )
    products = raw(
        spark,
        "products",
        columns,
        [
            ("f", "1", "a", "3", "Y", "Y", "30", "90"),
            ("f", "1", "a", "3.0", "N", "Y", " 9", "28"),
            ("f", "1", " ", "2", None, "N", "99", "99"),
            ("f", "2", "a", "5", "y", "Y", " ", None),
            ("f", "2", None, "4", "Y ", None, None, None),
            ("g", "1", None, "NA", "1", None, None, None),
        ],
    )
    listings_df = listings.formulary_drug(products, limit)
    assert rows(listings_df.drop("st", "selected")) == [
        ("f", "1", 3, 2, 3, True, True, "9", "90", 2),
        ("f", "2", 4, 4, 5, False, True, None, None, 1),
        ("g", "1", None, None, None, False, False, None, None, 0),
    ]


class TestDrugs:
    def test_selects_most_specific_current_name(self, spark):
        vocabulary = raw(
            spark,
            "vocabulary",
            "rxcui sab tty drug_name suppress",
            [
                ("1", "RXNORM", "IN", "ingredient", "N"),
                ("1", "RXNORM", "SCD", "obsolete", "O"),
                ("1", "OTHER", "SCD", "foreign", "N"),
                ("1", "RXNORM", "SBD", "NA", "N"),
                ("1", "RXNORM", "SBD", "A later tie", "N"),
                ("1", "HISTORY", "SCD", "secondary", "N"),
                ("2", "HISTORY", "SCD", "", "N"),
                ("2", "HISTORY", "SCD", "retired", "O"),
                ("3", "RXNORM", "DF", None, "N"),
                ("4", "RXNORM", "SY", "synonym", "N"),
            ],
        )
        drug_ids = table(spark, "rxcui string", [("1",), ("2",), ("3",), ("4",)])
        assert rows(drugs.with_drug_names(drug_ids, drugs.best_names(vocabulary))) == [
            ("1", "NA", "SBD", "brand", "primary"),
            ("2", "retired", "SCD", "generic", "secondary"),
            ("3", "", "DF", "", "primary"),
            ("4", "(unknown)", "", "", "none"),
        ]

    def test_index_includes_drugs_found_only_in_exclusions(self, spark):
        products = raw(
            spark,
            "products",
            "formulary_id rxcui prior_authorization_yn",
            [
                ("f", "1", "Y"),
                ("g", "1", "N"),
                ("h", "2", "N"),
            ],
        )
        exclusions = raw(
            spark, "exclusions", "contract_id plan_id rxcui", [("H1", "1", "9")] * 2
        )
        index = drugs.drug_index(
            listings.drug_dim(listings.formulary_drug(products)),
            products.select("formulary_id").distinct(),
            exclusions,
            drugs.best_names(raw(spark, "vocabulary", "rxcui", [])),
        )
        assert rows(index, "row_no rxcui n_form cov_pct pa_pct excl_plans") == [
            (1, "1", 2, 66.7, 50.0, 0),
            (2, "2", 1, 33.3, 0.0, 0),
            (3, "9", 0, 0.0, None, 1),
        ]


def test_county_name_matching_applies_fallbacks_in_order(spark):
    census = raw(
        spark,
        "census",
        "usps state_fp county_fp county_name",
        [
            ("VA", "51", "001", "Elm County"),
            ("VA", "51", "002", "Elm city"),
            ("IL", "17", "001", "Fox Island County"),
            ("IL", "17", "002", "Fox County"),
            ("IL", "17", "003", "DeWitt County"),
            ("PR", "72", "001", "Peñón Municipio"),
            ("DC", "11", "001", "District of Columbia"),
            ("AK", "02", "001", "Oak Borough"),
            ("AK", "02", "002", "Oak Census Area"),
        ],
    )
    locator = raw(
        spark,
        "locator",
        "county_code statename county",
        [
            ("a", "Virginia", "Elm"),
            ("b", "VIRGINIA ", "Elm City"),
            ("c", "Illinois", "Fox Island"),
            ("d", "Illinois", "De Witt"),
            ("e", "Puerto Rico", "Penon"),
            ("f", "Washington D.C.", "District of Columbia"),
            ("g", "Alaska", "Oak Parish"),
            ("h", "Illinois", "Elm"),
            ("i", "Atlantis", "Elm"),
        ],
    )
    assert rows(
        counties.build_county_crosswalk(locator, census), "county_code fips probe_no"
    ) == [
        ("a", "51001", 2),
        ("b", "51002", 1),
        ("c", "17001", 2),
        ("d", "17003", 4),
        ("e", "72001", 2),
        ("f", "11001", 1),
        ("g", "02001", 3),
        ("h", None, None),
        ("i", None, None),
    ]


def test_county_plan_index_sorts_sparse_indices_numerically(scattered):
    indices = [9, 10, 65_535, 65_536, 700_000, 10_000_000]
    plan_order = table(
        scattered, "plan_key string, plan_idx long", [(str(n), n) for n in indices]
    )
    county_plans = plan_order.select(lit("busy").alias("fips"), "plan_key")
    counties_df = table(scattered, "fips string", [("busy",), ("unserved",)])
    assert rows(
        counties.build_county_plan_index(counties_df, county_plans, plan_order)
    ) == [
        ("busy", 6, ",".join(map(str, indices))),
        ("unserved", 0, ""),
    ]


def test_county_coverage_counts_each_comparable_plan_once(spark):
    flags = table(
        spark,
        RESTRICTION_FLAGS_SCHEMA,
        [
            ("f", "1", False, False, False),
            ("g", "1", False, True, False),
            ("h", "2", True, True, True),
        ],
    )
    plan_rows = [("p", "MA", "f"), ("q", "PDP", "g"), ("r", "MA", "g")]
    plan_rows += [("orphan", "MA", "none"), ("employer", "OTHER", "f")]
    plan_dim = table(
        spark, "plan_key string, plan_type string, formulary_id string", plan_rows
    )
    area_rows = [(key, "a") for key, _, _ in plan_rows] + [
        ("p", "b"),
        ("orphan", "c"),
        ("p", "d"),
    ]
    service_area = table(spark, "plan_key string, county_code string", area_rows)
    crosswalk = [("a", "X"), ("b", "X"), ("c", "Y"), ("d", None)]
    county_plans = counties.plans_by_county(
        service_area, table(spark, "county_code string, fips string", crosswalk)
    )
    assert rows(reach.county_coverage(flags, plan_dim, county_plans)) == [
        ("1", "X", 3, 3, 1, 100.0, 33.3),
        ("2", "X", 3, 0, 0, 0.0, 0.0),
    ]
    pdp_only_df = reach.county_coverage(flags, plan_dim, county_plans, ["PDP"])
    assert rows(pdp_only_df, "rxcui n_plans n_unrestricted") == [
        ("1", 1, 0),
        ("2", 1, 0),
    ]
    single_drug_df = reach.county_coverage(
        flags, plan_dim, county_plans, only_drugs=["2"]
    )
    assert rows(single_drug_df, "rxcui n_plans n_covered") == [("2", 3, 0)]


class TestStatusVectors:
    def test_encodes_restriction_flags_as_characters(self, spark):
        flags = table(
            spark,
            RESTRICTION_FLAGS_SCHEMA,
            [
                ("10", "a", True, False, True),
                ("9", "a", False, False, False),
                ("9", "b", False, True, False),
            ],
        )
        matrix = status.status_matrix(flags, listings.formulary_order(flags))
        assert rows(matrix) == [("a", "b1"), ("b", "-5")]

    def test_multi_segment_vectors_round_trip(self, scattered):
        rng = random.Random(2)
        indices_by_drug = {
            "all": range(150),
            "first": [0],
            "last": [149],
            "gaps": [15, 16, 100, 101],
        }
        listing_rows = sorted(
            (f"{formulary_idx:03d}", drug, *(rng.random() < 0.5 for _ in range(3)))
            for drug in indices_by_drug
            for formulary_idx in indices_by_drug[drug]
        )
        flags = table(scattered, RESTRICTION_FLAGS_SCHEMA, listing_rows)
        formulary_order = listings.formulary_order(flags)
        matrix = status.status_matrix(flags, formulary_order, segment=32).checkpoint()
        expanded_df = status.expand_status_matrix(matrix, formulary_order, segment=40)
        assert expanded_df.count() == 4 * 150
        assert (
            rows(expanded_df.filter("listed"), "formulary_id rxcui pa st ql")
            == listing_rows
        )


class TestCosts:
    ROW = f"{PLAN_KEY_COLUMNS} coverage_level tier days_supply"

    @pytest.fixture
    def plan_dim(self, spark):
        values = [("H1_1_0", None), ("H1_2_0", "Y")]
        return table(spark, "plan_key string, suppressed_yn string", values)

    def test_schedule_parses_cost_terms_and_excludes_suppressed_plans(
        self, spark, plan_dim
    ):
        cost_columns = (
            "cost_type_pref cost_amt_pref cost_min_amt_pref cost_max_amt_pref"
        )
        costs_df = raw(
            spark,
            "costs",
            f"{self.ROW} {cost_columns}",
            [
                ("H1", "1", "0", None, "1", "9", "0", "5", "1", "2"),
                ("H1", "1", "0", "1", "10", "2", "2", " ", "0", "50"),
                ("H1", "1", "0", "1", "2", "4", "1", ".5", "1", "2"),
                ("H1", "2", "0", "1", "1", "1", "1", "5", "0", "0"),
                ("H9", "9", "9", "1", "1", "1", "1", "5", "0", "0"),
            ],
        )
        schedule = costs.build_cost_schedule(costs_df, plan_dim)
        assert schedule.count() == 12
        assert rows(
            schedule.filter("channel = 'pref'").drop("line_no", "channel", "plan_key")
        ) == [
            (1, "Initial coverage", 2, "60-day", "copay", 0.5, None, None),
            (2, "Initial coverage", 10, "90-day", "coinsurance", 0.0, None, 50.0),
            (3, None, 1, "9", "not_offered", None, None, None),
        ]

    def test_insulin_schedule_classifies_cost_kind(self, spark, plan_dim):
        cases = [(" ", None), ("35", ".25"), ("0", "0"), ("junk", "0")]
        values = [
            ("H1", "1", "0", str(tier), *amounts) for tier, amounts in enumerate(cases)
        ]
        columns = f"{PLAN_KEY_COLUMNS} tier copay_amt_pref_insln coin_amt_pref_insln"
        insulin = raw(spark, "insulin", columns, values)
        schedule = costs.build_insulin_schedule(insulin, plan_dim).filter(
            "channel = 'pref'"
        )
        expected_kinds = ["none", "lesser", "copay", "coinsurance"]
        assert rows(schedule, "tier cost_kind") == list(enumerate(expected_kinds))

    def test_tier_costs_align_across_plans_and_fall_back_to_standard_retail(
        self, spark
    ):
        cost_columns = "cost_type_pref cost_amt_pref cost_type_nonpref cost_amt_nonpref"
        costs_df = raw(
            spark,
            "costs",
            f"{self.ROW} {cost_columns}",
            [
                ("H1", "1", "0", "1", "1", "1", "1", "5", "1", "9"),
                ("H1", "1", "0", "1", "2", "1", "0", "5", "0", "9"),
                ("H1", "1", "0", "1", "2", "1", "1", "5", "1", "9"),
                ("S7", "1", "0", "1", "1", "1", "0", "5", "2", ".3"),
                ("S7", "1", "0", "3", "4", "1", "1", "5", "1", "9"),
            ],
        )
        selected_plans = table(
            spark, "basket int, plan_key string", [(1, "H1_1_0"), (1, "S7_1_0")]
        )
        tier_costs = comparison.get_tier_costs(selected_plans, costs_df, by="basket")
        assert rows(tier_costs, "plan_key tier channel cost_kind amount") == [
            ("H1_1_0", 1, "pref", "copay", 5.0),
            ("H1_1_0", 2, "none", "not_offered", None),
            ("S7_1_0", 1, "nonpref", "coinsurance", 0.3),
            ("S7_1_0", 2, "none", "not_offered", None),
        ]


def test_comparison_pivots_plans_in_requested_order(spark):
    plan_info = raw(
        spark,
        "plan_info",
        f"{PLAN_KEY_COLUMNS} premium",
        [
            ("H1", "1", "0", "5"),
            ("S2", "1", "0", "7"),
            ("H3", "1", "0", "9"),
        ],
    )
    plan_dim = plans.plan_dim(plan_info)
    flags = table(spark, RESTRICTION_FLAGS_SCHEMA, [])
    stats = plans.plan_stats(
        comparison.select_plans_by_key(plan_dim, {"mine": ["S2_1_0", "H1_1_0"]}),
        listings.formulary_stats(flags, listings.formulary_order(flags)),
        raw(spark, "exclusions", "rxcui", []),
    )
    pivoted_df = comparison.pivot_comparison(stats, by="comparison")
    pivoted_df = pivoted_df.filter("metric IN ('premium', 'plan_type')")
    assert rows(pivoted_df, "comparison text_1 text_2 num_1 num_2 num_3") == [
        ("mine", None, None, 7.0, 5.0, None),
        ("mine", "PDP", "MA", None, None, None),
    ]
    with pytest.raises(ValueError, match="alone"):
        comparison.select_plans_by_key(plan_dim, {"alone": ["H1_1_0"]})


def test_shared_exclusion_count_is_zero_when_any_plan_has_no_exclusions(spark):
    plan_rows = [
        (1, "H1", "1"),
        (1, "H2", "1"),
        (2, "H1", "1"),
        (2, "H3", "1"),
        (3, "H3", "1"),
    ]
    selected_plans = table(
        spark, "basket int, contract_id string, plan_id string", plan_rows
    )
    exclusions = raw(
        spark,
        "exclusions",
        "contract_id plan_id rxcui",
        [
            ("H1", "1", "a"),
            ("H1", "1", "b"),
            ("H1", "1", "b"),
            ("H2", "1", "a"),
        ],
    )
    counts_df = comparison.count_shared_exclusions(
        selected_plans, exclusions, by="basket"
    )
    assert rows(counts_df) == [(1, 2, 1, 2), (2, 2, 0, 2), (3, 1, 0, 0)]


class TestSearch:
    def test_matching_is_literal_case_insensitive_and_accent_sensitive(self, spark):
        index = table(
            spark,
            "rxcui string, drug_name string, selected boolean",
            [
                ("720", "Éa [X.]", False),
                ("172", "ea [XY]", True),
            ],
        )
        requests = [
            search.DrugSearch(" éA "),
            search.DrugSearch("x.]"),
            search.DrugSearch("72"),
            search.DrugSearch(),
            search.DrugSearch("[", selected=True),
            search.DrugSearch("nothing"),
        ]
        assert rows(search.search(index, requests), "request_no rxcui n_matches") == [
            (1, "720", 1),
            (2, "720", 1),
            (3, "720", 1),
            (4, "172", 2),
            (4, "720", 2),
            (5, "172", 1),
        ]

    def test_suggestions_skip_selected_plans_and_short_queries(self, spark):
        values = [
            ("a", "Gold"),
            ("b", None),
            ("c", "gold"),
            ("d", "Marigold"),
            ("e", "Gold"),
        ]
        candidates = search.match_plans_by_name(
            table(spark, "plan_key string, plan_name string", values), ["GO", " g "]
        )
        selected_plans = candidates.filter(col("plan_key") == "c")
        assert rows(
            search.get_plan_suggestions(candidates, selected_plans, size=2)
        ) == [
            (1, 1, "a", "Gold"),
            (1, 2, "d", "Marigold"),
        ]
