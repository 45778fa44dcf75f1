"""Test query edge cases on small synthetic datasets with hand-calculated expected results."""

import math

import pytest

from caregrid.access import coverage_gaps, geography, scorecards, services
from caregrid.coverage import listings, queries
from caregrid.coverage.search import PlanSearch
from caregrid.operators.conditions import Condition, Rule
from tests.support import rows, table, write_landing_tables

GOLD = "H1_001_000"
GOLD_2 = "H1_001_001"
SAVER = "S2_001_000"
LOST = "R3_001_000"
MARKET_INPUTS = {
    "plan_info": (
        "contract_id plan_id segment_id contract_name plan_name formulary_id premium county_code"
        " snp plan_suppressed_yn",
        [
            ("H1", "001", "000", "Compañía", "Gold", "f1", "10", "100", "0", "N"),
            ("H1", "001", "001", "Acme", "Gold Plus", "f1", "20", "100", "2", "Y"),
            ("S2", "001", "000", "", "Saver", "f2", None, None, "0", "N"),
            ("R3", "001", "000", "Golden Years", "Lost", "gone", "5", None, None, "N"),
        ],
    ),
    "products": (
        "formulary_id rxcui ndc tier_level_value prior_authorization_yn selected_drug_yn",
        [
            ("f1", "1", "a", "2", "Y", "Y"),
            ("f1", "1", "b", "2", "N", "N"),
            ("f1", "2", "c", "0", "N", "N"),
            ("f1", "3", "d", "1", "N", "N"),
            ("f2", "2", "c", "5", "N", "N"),
            ("f3", "2", "c", "NA", "N", "Y"),
            ("f3", "1", "a", "2", "N", "N"),
        ],
    ),
    "exclusions": (
        "contract_id plan_id rxcui tier",
        [("H1", "001", "8", "1")] * 2
        + [("H1", "001", "9", "2"), ("S2", "001", "8", "")],
    ),
    "indications": (
        "contract_id plan_id rxcui disease",
        [("S2", "001", "2", "Gout"), ("X", "0", "7", None)],
    ),
    "costs": (
        "contract_id plan_id segment_id coverage_level tier days_supply cost_type_pref"
        " cost_amt_pref cost_type_nonpref cost_amt_nonpref",
        [
            ("H1", "001", "000", "1", "2", "1", "1", "7", "1", "9"),
            ("H1", "001", "001", "1", "2", "1", "1", "8", "0", None),
            ("S2", "001", "000", "1", "5", "1", "0", None, "2", ".25"),
        ],
    ),
    "locator": ("county_code statename county", [("100", "Virginia", "Elm")]),
    "vocabulary": (
        "rxcui sab tty drug_name suppress",
        [
            ("1", "RXNORM", "SBD", "Zol 2 MG / Def 5 MG Tablet [Xy]", "N"),
            ("2", "RXNORM", "SCD", "ZOL 2 MG / def 5 MG Tablet", "N"),
            ("3", "RXNORM", "SCD", "zol 4 MG / def 9 MG Tablet", "N"),
            ("8", "RXNORM", "BPCK", "zol 1 MG / def 1 MG Pack", "N"),
            ("9", "RXNORM", "SCD", "Alone 1 MG", "N"),
        ],
    ),
    "plan_picks": (
        "comparison_id plan_keys",
        [(1, [None, SAVER, "h1_001_000", SAVER, GOLD]), (2, [GOLD, GOLD]), (3, None)],
    ),
    "document_requests": (
        "doc_kind doc_key",
        [
            ("plan", SAVER),
            ("plan", SAVER),
            ("plan", LOST),
            ("drug", "9"),
            ("formulary", "f2"),
            ("formulary", "gone"),
            ("drug", "09"),
            ("drug", None),
            ("county", "100"),
        ],
    ),
}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return write_landing_tables(tmp_path_factory.mktemp("market"), MARKET_INPUTS)


class TestMarket:

    def test_tier_zero_sorts_with_null_tiers_and_is_excluded_from_histogram(
        self, spark, market
    ):
        formularies_df = queries.drug_formularies(spark, market).filter("rxcui = '2'")
        assert rows(formularies_df, "row_no formulary_id tier n_plans sponsors") == [
            (1, "f2", 5, 1, ""),
            (2, "f1", 0, 2, "Acme; Compañía"),
            (3, "f3", None, 0, ""),
        ]
        histogram = rows(queries.drug_tier_histogram(spark, market))
        assert histogram == [("1", 2, 2), ("2", 5, 1), ("3", 1, 1)]

    def test_plan_search_matches_name_sponsor_or_key_prefix(self, spark, market):
        requests = [
            PlanSearch(" GOLD "),
            PlanSearch("s2_"),
            PlanSearch("001"),
            PlanSearch("compania"),
            PlanSearch("gold", snp="2", state="VA"),
            PlanSearch("gold", plan_type="MA_REGIONAL"),
        ]
        assert rows(
            queries.search_plans(spark, market, requests),
            "request_no plan_key n_matches",
        ) == [
            (1, GOLD, 3),
            (1, GOLD_2, 3),
            (1, LOST, 3),
            (2, SAVER, 1),
            (5, GOLD_2, 1),
            (6, LOST, 1),
        ]

    def test_formulary_browse_excludes_plans_without_listings(self, spark, market):
        matches_df = queries.plan_formulary_browse(spark, market, " zol 2 ")
        assert rows(matches_df, "plan_key rxcui tier pa n_matches") == [
            (GOLD, "1", 2, True, 2),
            (GOLD, "2", 0, False, 2),
            (GOLD_2, "1", 2, True, 2),
            (GOLD_2, "2", 0, False, 2),
            (SAVER, "2", 5, False, 1),
        ]

    def test_any_flagged_product_marks_drug_selected_across_formularies(
        self, spark, market
    ):
        selected_df = queries.selected_drugs(spark, market)
        assert rows(selected_df, "row_no rxcui n_formularies") == [
            (1, "2", 3),
            (2, "1", 2),
        ]

    def test_no_formulary_differs_from_not_listed_and_suppressed_costs_are_null(
        self, spark, market
    ):
        not_offered = "none", "not_offered", None
        assert rows(queries.selected_drug_cost_sharing(spark, market)) == [
            (GOLD, "1", "restricted", 2, "pref", "copay", 7.0),
            (GOLD, "2", "unrestricted", 0, *not_offered),
            (GOLD_2, "1", "restricted", 2, None, None, None),
            (GOLD_2, "2", "unrestricted", 0, None, None, None),
            (LOST, "1", "no_formulary", None, *not_offered),
            (LOST, "2", "no_formulary", None, *not_offered),
            (SAVER, "1", "not_listed", None, *not_offered),
            (SAVER, "2", "unrestricted", 5, "nonpref", "coinsurance", 0.25),
        ]

    def test_retains_indications_without_matching_drug_name_or_plan(
        self, spark, market
    ):
        assert rows(queries.named_indications(spark, market)) == [
            ("S2_001", "2", "ZOL 2 MG / def 5 MG Tablet", "Gout"),
            ("X_0", "7", "(unknown)", None),
        ]

    def test_counts_molecule_once_across_strengths_and_excludes_packs(
        self, spark, market
    ):
        coverage = rows(queries.brand_generic_coverage(spark, market))
        assert coverage == [("zol / def", 2, 1, 100.0, 66.7, 1, 0)]

    def test_plan_comparison_skips_null_duplicate_and_unknown_keys(
        self, spark, market, caplog
    ):
        comparison_df = queries.compare_chosen_plans(spark, market)
        assert "2 have fewer than two known plans" in caplog.text
        metrics_df = comparison_df.filter("metric RLIKE 'tier|shared|premium'")
        assert rows(metrics_df.drop("min_amount", "max_amount")) == [
            (1, 1, "n_shared", SAVER, None, 1.0, None),
            (1, 1, "premium", SAVER, None, None, None),
            (1, 1, "tier_2", SAVER, "not_offered", None, "none"),
            (1, 1, "tier_5", SAVER, "coinsurance", 0.25, "nonpref"),
            (1, 2, "n_shared", GOLD, None, 1.0, None),
            (1, 2, "premium", GOLD, None, 10.0, None),
            (1, 2, "tier_2", GOLD, "copay", 7.0, "pref"),
            (1, 2, "tier_5", GOLD, "not_offered", None, "none"),
        ]
        segments_df = queries.compare_chosen_plans(spark, market, [GOLD_2, GOLD])
        assert rows(segments_df.filter("metric = 'n_shared'"), "slot amount") == [
            (1, 2.0),
            (2, 2.0),
        ]


class TestAccess:

    def test_drug_mix_excludes_non_drug_codes_and_treats_null_volume_as_zero(
        self, spark
    ):
        service_rows = [
            ("u", "J0178", 1.5),
            ("u", "J0178", 2.0),
            ("u", "Q5124", None),
            ("u", "67028", 9.0),
        ]
        drug_mix_df = services.compute_drug_mix(
            table(spark, "unit_id string, hcpcs string, services double", service_rows)
        )
        assert rows(drug_mix_df, "hcpcs drug_class services") == [
            ("J0178", "originator", 3.5),
            ("Q5124", "biosimilar", 0.0),
        ]

    def test_counts_rows_by_state_separately_per_table(self, spark):
        inputs = {"a": [(["VA", "AL"],), (["VA"],), ([],), (None,)], "b": [(["VA"],)]}
        tables = {
            name: table(spark, "states array<string>", data)
            for name, data in inputs.items()
        }
        state_counts = rows(geography.count_rows_by_state(tables))
        assert state_counts == [("a", "AL", 1, 1), ("a", "VA", 2, 2), ("b", "VA", 1, 1)]

    def test_tied_composite_scores_share_national_rank(self, spark):
        score_schema = ", ".join(
            f"{name} double" for name in (*scorecards.DIMENSIONS, "composite")
        )
        composites = {"a": 70.0, "b": 70.0, "c": 10.0, "d": math.nan}
        scorecards_df = table(
            spark,
            f"unit_id string, {score_schema}",
            [(u, *[c] * 8) for u, c in composites.items()],
        )
        ranked_df = scorecards.rank_scorecards(
            scorecards_df, [Rule(1, "r", (Condition("supply", ">", 50),), "Go.")]
        )
        assert rows(ranked_df, "unit_id composite_rank n_actions") == [
            ("a", 1, 1),
            ("b", 1, 1),
            ("c", 3, 0),
            ("d", None, 0),
        ]

    def test_coverage_gaps_deduplicate_plans_across_counties_in_unit(
        self, spark, market
    ):
        county_plans = [
            ("1", GOLD),
            ("2", GOLD),
            ("2", SAVER),
            ("2", LOST),
            ("3", SAVER),
        ]
        gaps_df = coverage_gaps.compute_unit_coverage_gaps(
            table(
                spark,
                "unit_id string, screen_score double",
                [("u", 1.0), ("v", 2.0), ("w", 3.0)],
            ),
            table(
                spark,
                "fips string, unit_id string",
                [("1", "u"), ("2", "u"), ("3", "v")],
            ),
            table(spark, "fips string, plan_key string", county_plans),
            queries.plan_dim(spark, market),
            listings.clean_products(
                spark.read.parquet(f"{market}/formulary_listings.parquet")
            ),
        )
        assert rows(gaps_df) == [("u", 1.0, 2, 2.0, 0, 1), ("v", 2.0, 1, 1.0, 2, 0)]
