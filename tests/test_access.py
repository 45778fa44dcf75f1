"""Unit tests for the access analyses, using small synthetic datasets."""

import random
from datetime import date

import pytest

from caregrid.access import (
    counties,
    geography,
    policy,
    population,
    scorecards,
    screen,
    services,
    sites,
    trials,
)
from tests.support import raw, rows, create_pages_df, make_study, table

ATTRIBUTED_SCHEMA = (
    "unit_id string, npi string, last_name string, hcpcs string, services double"
)
UNITS_SCHEMA = "unit_id string, pop65 long, medicare_benes long, svi double, ma_pct double, rucc int"


class TestGeography:
    def test_only_metropolitan_counties_are_assigned_to_a_cbsa(self, spark):
        gazetteer = raw(
            spark,
            "gazetteer",
            "fips usps county_name",
            [
                ("1001", " AL ", "Ash"),
                ("01001", "TX", "Repeat"),
                ("01002", "AL", "Birch"),
                ("72003", "PR", "Cedro"),
                (None, "AL", "Nowhere"),
            ],
        )
        metro = raw(
            spark,
            "metro",
            "state_fp county_fp cbsa_code cbsa_title metro_class",
            [
                ("1", " 1", "100", "Ashville", geography.METROPOLITAN),
                ("1", "2", "200", "Birchton", "Micropolitan Statistical Area"),
                ("01", "002", "100", "Ashville", geography.METROPOLITAN),
                (None, None, "Footnote", None, None),
            ],
        )
        units = geography.assign_units(
            geography.clean_counties(gazetteer), geography.clean_metro_crosswalk(metro)
        )
        assert rows(units, "fips unit_id unit_name mac") == [
            ("01001", "cbsa:100", "Ashville", "JJ"),
            ("01002", "county:01002", "Birch, AL", "JJ"),
            ("72003", "county:72003", "Cedro, PR", None),
        ]

    def test_zcta_maps_to_largest_overlap_with_ties_resolved_to_last(self, spark):
        overlap = raw(
            spark,
            "overlap",
            "zcta fips land_area",
            [
                ("1", "a", "10"),
                ("1", "b", "9"),
                ("1", "b", "9"),
                ("1", None, "99"),
                ("2", "z", "junk"),
                ("2", "a", "0"),
            ],
        )
        assert rows(geography.map_zctas_to_counties(overlap)) == [
            ("1", "a", 10.0),
            ("2", "a", 0.0),
        ]


class TestCountySources:
    RESPONSE = (
        ("county", "state", "B01001_049E", "B01001_020E", "B01001_026E", "B01001_001E"),
        ("001", "01", "5", "7", "1000", "90"),
        ("002", "01", "N", None, "1000", "junk"),
    )

    @pytest.mark.parametrize(
        ("payloads", "expected"),
        [
            (
                {1: "<html>", 2: RESPONSE},
                [("01001", 90, 12, "survey"), ("01002", 0, 0, "survey")],
            ),
            ({1: RESPONSE, 2: "<html>"}, [("01001", 50, 5, "estimates")]),
            ({}, [("01001", 50, 5, "estimates")]),
        ],
    )
    def test_population_falls_back_to_estimates_unless_latest_response_has_data(
        self, spark, payloads, expected
    ):
        columns = "state_fp county_fp data_year popestimate age65plus_tot"
        estimates = raw(
            spark,
            "estimates",
            columns,
            [
                ("1", "1", "4", "40", "4"),
                ("1", "1", "5", "*", "5"),
                ("1", "1", "5", "50", "5"),
                ("1", "2", "4", "40", "4"),
            ],
        )
        result = population.resolve_county_population(
            create_pages_df(spark, "age_bands", payloads), estimates
        )
        assert rows(result) == expected

    def test_enrollment_uses_latest_annual_county_rows(self, spark):
        columns = "fips data_year data_month bene_geo_lvl tot_benes ma_and_oth_benes"
        enrollment = raw(
            spark,
            "enrollment",
            columns,
            [
                ("01001", "2024", "Year", "County", "12000", "5000"),
                ("01001", "2025", "March", "County", "1", "1"),
                ("01002", "2023", "Year", "County", "10", "5"),
                ("01002", "2024", "Year", "County", "0", "0"),
                ("01003", "2024", "Year", "County", "10", "*"),
                ("1004", "2024", "Year", "County", "10", "5"),
            ],
        )
        assert rows(counties.compute_enrollment_penetration(enrollment)) == [
            ("01001", 12000, 5000, 41.7)
        ]

    def test_drops_svi_missing_value_sentinel(self, spark):
        svi = raw(
            spark,
            "svi",
            "fips rpl_themes",
            [("1001", "-999"), ("1001", "0"), ("2", "n/a")],
        )
        assert rows(counties.clean_svi(svi)) == [("01001", 0.0)]

    def test_roster_keeps_one_address_per_provider(self, spark):
        clinicians = raw(
            spark,
            "clinicians",
            "npi pri_spec zip_code",
            [
                ("1", "OPTOMETRY", "11111"),
                ("1", "OPHTHALMOLOGY", "222229999"),
                ("1", "OPHTHALMOLOGY", "00000"),
                ("2", "Ophthalmology", "33333"),
            ],
        )
        assert rows(counties.provider_roster(clinicians), "npi zip5") == [
            ("1", "22222")
        ]

    def test_partial_load_fails_county_count_check(self):
        outcomes = [
            counties.check_county_count(n).passed for n in (9, 10, 3_000, 3_001)
        ]
        assert outcomes == [True, False, False, True]


def test_unit_aggregation_skips_incomplete_counties_and_excluded_state(spark):
    county_units = table(
        spark,
        "fips string, state_code string, unit_id string, unit_type string, unit_name string,"
        " mac string",
        [
            ("1", "NY", "m", "cbsa", "Metro", "JK"),
            ("2", "NJ", "m", "cbsa", "Metro", "JL"),
            ("3", "PA", "m", "cbsa", "Metro", "J1"),
            ("4", "CT", "m", "cbsa", "Metro", "J0"),
            ("5", None, "empty", "county", None, None),
            ("6", "CT", "gone", "county", "Gone", "JK"),
        ],
    )
    metrics = table(
        spark,
        "fips string, pop65 long, svi double, ma_pct double, medicare_benes long,"
        " eye_providers long",
        [
            ("1", 100, 0.2, 10.0, 90, 1),
            ("2", 300, 0.6, 50.0, 200, 2),
            ("3", 900, None, 50.0, 900, 9),
            ("4", 900, 0.9, 90.0, 900, 9),
            ("5", 0, 0.5, 50.0, 3, 0),
            ("6", 900, 0.9, 90.0, 900, 9),
        ],
    )
    rurality = table(spark, "fips string, rucc int", [("1", 1), ("3", 4), ("4", 9)])
    assert rows(screen.aggregate_to_units(county_units, metrics, rurality)) == [
        ("empty", "county", None, "", None, 0, 3, 0, None, None, None),
        ("m", "cbsa", "Metro", "NJ,NY", "JK", 400, 290, 3, 0.5, 40.0, 4),
    ]
    assert screen.report_excluded_state(county_units) == {
        "n_excluded_units": 2,
        "n_excluded_counties": 2,
    }
    assert (
        screen.aggregate_to_units(
            county_units, metrics, rurality, excluded_state=None
        ).count()
        == 3
    )


def test_top_providers_break_ties_by_npi_and_exclude_null_names(spark):
    attributed = table(
        spark,
        ATTRIBUTED_SCHEMA,
        [
            ("u", "3", "Cole", "67028", 4.0),
            ("u", "3", "Cole", "92134", 1.0),
            ("u", "2", "Boyd", "67028", 5.0),
            ("u", "4", "Dunn", "67028", 5.0),
            ("u", "1", None, "67028", 99.0),
            ("v", "5", "Eads", "67028", None),
        ],
    )
    assert rows(
        services.get_top_providers(attributed, size=2), "unit_id place_no npi services"
    ) == [
        ("u", 1, "2", 5.0),
        ("u", 2, "3", 5.0),
        ("v", 1, "5", 0.0),
    ]


def test_study_dedup_keeps_first_active_record_and_its_us_sites(spark):
    us_site = {"country": "United States", "zip": "12345-6789"}
    non_us_site = {"country": "Elsewhere"}
    studies = trials.merge_studies(
        create_pages_df(
            spark,
            "studies",
            {
                1: {
                    "studies": [
                        make_study("A", "COMPLETED", us_site),
                        make_study("B", "RECRUITING"),
                    ]
                },
                2: {
                    "studies": [
                        make_study("A", "RECRUITING", non_us_site, us_site),
                        make_study("A", "RECRUITING", us_site),
                    ]
                },
            },
        )
    )
    assert rows(studies, "nct_id page_id n_copies") == [("A", 2, 2), ("B", 1, 1)]
    assert rows(trials.trial_sites(studies), "nct_id site_no city zip5") == [
        ("A", 2, "", "12345")
    ]


def test_policy_summary_counts_only_linked_articles_without_join_fanout(spark):
    articles = raw(
        spark,
        "articles",
        "article_id last_updated",
        [
            ("A52451", "2024-03-01 10:00:00"),
            ("7", "pending"),
            ("8", "2030-01-01"),
        ],
    )
    links = raw(
        spark,
        "article_links",
        "article_id hcpc_code_id",
        [
            ("A52451", " 67028 "),
            ("A52451", "J0178"),
            ("7", "92134"),
            ("8", "j0178"),
            ("9", "67028"),
        ],
    )
    linked_articles = policy.policy_articles(articles, links)
    assert rows(policy.policy_summary(linked_articles)) == [
        (2, True, date(2024, 3, 1), 75.0)
    ]
    assert rows(policy.policy_summary(linked_articles.limit(0))) == [
        (0, False, None, 50.0)
    ]


class TestScorecards:
    @pytest.fixture
    def units(self, spark):
        values = [("busy", 1000, 500, 0.9, 60.0, 7), ("idle", 1000, 0, 0.1, 50.0, 1)]
        return table(spark, UNITS_SCHEMA, values)

    @pytest.fixture
    def details(self, spark):
        attributed = [
            ("busy", "1", "A", "67028", 30.0),
            ("busy", "1", "A", "67028", 20.0),
            ("busy", "2", "B", "67028", None),
            ("busy", "3", "C", "Q5124", 100.0),
            ("busy", "3", "C", "J0178", 400.0),
            ("unselected", "4", "D", "67028", 1.0),
        ]
        affiliations = [
            ("1", "Rural HOSPITAL"),
            ("1", "Hospital"),
            ("2", "Hospice"),
            ("3", "Hospital"),
        ]
        return scorecards.ScorecardInputs(
            services=table(spark, ATTRIBUTED_SCHEMA, attributed),
            entities=table(spark, "unit_id string", []),
            trial_sites=table(spark, "unit_id string, nct_id string", []),
            affiliations=table(spark, "npi string, facility_type string", affiliations),
            articles=table(spark, "article_id string, last_update date", []),
        )

    def test_computes_metrics_scores_and_actions(self, units, details):
        scorecards_df = scorecards.build_scorecards(units, details).checkpoint()
        metric_columns = (
            "unit_id injectors inj_per_1k_benes biosimilar_share_pct hospital_share"
        )
        assert rows(scorecards_df, metric_columns) == [
            ("busy", 2, 100.0, 20.0, 0.5),
            ("idle", 0, None, 0.0, 0.0),
        ]
        assert rows(
            scorecards_df, " ".join(["unit_id", *scorecards.DIMENSIONS, "composite"])
        ) == [
            ("busy", 100.0, 50.0, 100.0, 100.0, 50.0, 50.0, 100.0, 78.6),
            ("idle", 50.0, 50.0, 50.0, 50.0, 50.0, 50.0, 50.0, 50.0),
        ]
        actions = scorecards.flatten_actions(
            scorecards.build_unit_actions(scorecards_df)
        )
        assert rows(actions, "unit_id rule_no metric_1 value_1 metric_2") == [
            ("busy", 7, "access_risk", 100.0, None),
            ("busy", 8, "injectors", 2.0, None),
            ("idle", 8, "injectors", 0.0, None),
        ]

    def test_applies_custom_weights_and_rejects_unknown_dimensions(
        self, units, details
    ):
        scorecards_df = scorecards.build_scorecards(
            units, details, {"supply": 0.9, "policy": 0.1}
        )
        assert rows(scorecards_df, "unit_id composite") == [
            ("busy", 95.0),
            ("idle", 50.0),
        ]
        with pytest.raises(ValueError, match="typo"):
            scorecards.build_scorecards(units, details, {"typo": 1.0})


@pytest.mark.parametrize("finish_at", [10_000, 10])
def test_care_networks_match_reference_connected_components(spark, finish_at):
    rng = random.Random(4)
    edges = [(str(rng.randrange(150)), str(rng.randrange(150))) for _ in range(170)]
    edges += [(f"chain {n}", f"ward {n + step}") for n in range(40) for step in (0, 1)]
    edges += [
        ("alone", None),
        ("apart", " "),
        ("also apart", " "),
        (" ", "1"),
        (None, "2"),
    ]
    edges += edges[:9]

    valid_edges = [(npi, facility) for npi, facility in edges if npi and npi.strip()]
    expected = []
    for npi in sorted({npi for npi, _ in valid_edges}):
        members, prev_size = {npi}, 0
        while len(members) > prev_size:
            prev_size = len(members)
            facilities = {
                facility
                for provider, facility in valid_edges
                if provider in members and facility and facility.strip()
            }
            members |= {
                provider for provider, facility in valid_edges if facility in facilities
            }
        expected.append((npi, min(members), len(members), len(facilities)))

    affiliations = table(spark, "npi string, facility_id string", edges)
    assert rows(sites.build_care_networks(affiliations, finish_at)) == expected
