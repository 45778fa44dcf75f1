"""Tests that the physical query plans scale to large tables."""

import re

import pytest

from caregrid.cli import get_named_queries
from caregrid.coverage.model import CoverageModel
from caregrid.coverage.status import expand_status_matrix
from caregrid.sources.tables import LandedTables
from tests.support import get_physical_plan, recorded_plans


def decoded_vectors(spark, folder):
    model = CoverageModel(spark, LandedTables(spark, folder)).pin("status_matrix")
    return expand_status_matrix(model.status_matrix, model.formulary_order)


QUERIES = {**get_named_queries(), "decoded_vectors": decoded_vectors}


@pytest.fixture
def plan_of(scattered, small_tables):
    return lambda name: get_physical_plan(QUERIES[name](scattered, small_tables))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("formulary_drug", 1),
        ("plan_dim", 1),
        ("provider_roster", 1),
        ("merge_studies", 1),
        ("unit_drug_mix", 1),
        ("attributed_services", 0),
        ("condition_filter", 0),
    ],
)
def test_shuffle_count_with_auto_broadcast_disabled(plan_of, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan_of(name))) == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "county_coverage",
        "selected_drug_cost_sharing",
        "decoded_vectors",
        "paginate_plans",
        "compare_tier_costs",
        "search_plans",
        "county_name_crosswalk",
        "formulary_stats",
    ],
)
def test_no_cross_join_row_wise_udf_or_single_partition_shuffle(
    scattered, plan_of, name
):
    with recorded_plans(scattered) as intermediate_plans:
        final_plan = plan_of(name)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython|SinglePartition", final_plan
    )
    for plan in intermediate_plans:
        assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
        single_partition_inputs = re.findall(
            r"Input \S+ (.*)\nArguments: SinglePartition", plan
        )
        partial_aggregates = re.findall(
            r"Functions \S+ \[partial_.*\n.*\nResults \S+ (.*)", plan
        )
        assert set(single_partition_inputs) <= set(partial_aggregates)


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(pri_spec,OPHTHALMOLOGY)" in plan_of("provider_roster")
    assert "In(hcpcs_cd" in plan_of("attributed_services")
    assert "description" not in plan_of("policy_articles")
    assert "tier_level_value" not in plan_of("drug_dim")


@pytest.mark.parametrize("name", ["population_from_age_bands"])
def test_filters_do_not_reparse_json_payload(plan_of, name):
    assert sum("from_json" in line for line in plan_of(name).splitlines()) == 1
