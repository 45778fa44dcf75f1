"""Nested documents published by the coverage build, and their flattened views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from caregrid import codes
from caregrid.coverage.costs import clean_costs, clean_insulin_costs
from caregrid.coverage.drugs import (
    EXCLUSION_TERM_COLUMNS,
    NAME_SORT_COLUMNS,
    with_drug_names,
)
from caregrid.coverage.listings import LIMIT_COLUMNS, RESTRICTION_COLUMNS
from caregrid.coverage.status import status_character, unlisted_vector
from caregrid.functions.columns import typed_literal, fill_null
from caregrid.functions.text import contract_plan_key
from caregrid.operators.documents import (
    ENTRY_OFFSET,
    Documents,
    assemble_documents,
    is_head,
)
from caregrid.operators.joins import enrich, lookup
from caregrid.operators.lineage import materialize

# Maps each document type that supports lookup by key to its published document set.
DOCUMENT_SETS = {"drug": "drugs", "plan": "plans", "formulary": "formularies"}

_CODE_LABELS = {
    "plan_type": codes.PLAN_TYPE_LABELS,
    "snp": codes.SNP_LABELS,
    "phase": codes.PHASE_LABELS,
    "supply_code": codes.SUPPLY_LABELS,
}


def drug_documents(
    drug_index: DataFrame,
    status_matrix: DataFrame,
    formulary_order: DataFrame,
    listings: DataFrame,
    exclusions: DataFrame,
    indications: DataFrame,
) -> Documents:
    """Build each drug's document: status vector, terms by formulary, exclusions and indications."""
    vector = coalesce("vector", unlisted_vector(formulary_order)).alias("vector")
    headers = drug_index.join(status_matrix, "rxcui", "left")
    documents = assemble_documents(
        headers.select("rxcui", "drug_name", "brand_generic", "selected", vector),
        "rxcui",
        {
            "formularies": listings.select(
                "rxcui",
                "formulary_id",
                struct(
                    status_character().alias("status"), "tier", *LIMIT_COLUMNS
                ).alias("terms"),
            ),
            "excluded_by": exclusions.select(
                "rxcui", "contract_plan", "plan_name", *EXCLUSION_TERM_COLUMNS
            ),
            "indications": indications.select("rxcui", "contract_plan", "disease"),
        },
    )
    return documents.with_columns(formularies=map_from_entries("formularies"))


def flatten_drug_documents(documents: DataFrame) -> DataFrame:
    """Flatten drug documents to one row per formulary, exclusion or indication entry."""

    def build_entry(
        section: str, ref_id: Column, detail: Column, terms: Column | None = None
    ) -> Column:
        fields = {
            name: lit(None) if terms is None else terms[name]
            for name in ("tier", *LIMIT_COLUMNS)
        }
        fields = {"section": lit(section), "ref_id": ref_id, **fields, "detail": detail}
        return struct(*(value.alias(name) for name, value in fields.items()))

    entries = concat(
        transform(
            map_entries("formularies"),
            lambda e: build_entry(
                "formulary", e["key"], e["value"]["status"], e["value"]
            ),
        ),
        transform(
            "excluded_by",
            lambda e: build_entry("excluded", e["contract_plan"], e["plan_name"], e),
        ),
        transform(
            "indications",
            lambda e: build_entry("indication", e["contract_plan"], e["disease"]),
        ),
    )
    drug_names = documents.filter(is_head()).select("rxcui", "drug_name")
    parts = enrich(documents.filter(~is_head()).drop("drug_name"), drug_names, "rxcui")
    return parts.select("rxcui", "drug_name", inline(entries))


def plan_documents(
    plans: DataFrame,
    costs: DataFrame,
    insulin: DataFrame,
    exclusions: DataFrame,
    indications: DataFrame,
) -> Documents:
    """Build each plan's document: costs, insulin costs, exclusions and indications.

    Exclusions and indications apply to every segment of a plan.
    """
    segments = plans.select("plan_key", contract_plan_key())

    def expand_to_segments(df: DataFrame, *fields: str) -> DataFrame:
        joined = lookup(df, segments, "contract_plan", "inner")
        return joined.select("plan_key", *NAME_SORT_COLUMNS, *fields)

    return assemble_documents(
        plans.select("plan_key", "plan_name", "formulary_id", "suppressed_yn"),
        "plan_key",
        {
            "costs": clean_costs(costs),
            "insulin": clean_insulin_costs(insulin),
            "excluded": expand_to_segments(exclusions, *EXCLUSION_TERM_COLUMNS),
            "indications": expand_to_segments(indications, "disease"),
        },
    )


def compute_plan_control_totals(documents: DataFrame) -> DataFrame:
    """Compute entry counts and control totals for the arrays in each plan document."""

    def sum_elements(values: Column) -> Column:
        return F.sum(
            aggregate(values, lit(0.0), lambda acc, x: acc + fill_null(x, 0.0))
        )

    amounts = concat(*(f"costs.{channel}.amount" for channel in codes.CHANNELS))
    copays = concat(*(f"insulin.{channel}.copay" for channel in codes.CHANNELS))
    array_cols = ("costs", "insulin", "excluded", "indications")
    return documents.groupBy("plan_key").agg(
        *(F.sum(size(name)).alias(f"n_{name}") for name in array_cols),
        sum_elements(amounts).alias("cost_amount_sum"),
        F.sum(size(F.filter(amounts, isnull))).alias("n_null_amounts"),
        sum_elements(copays).alias("insulin_copay_sum"),
        F.min(array_min("excluded.drug_name")).alias("first_excluded_name"),
    )


def formulary_documents(
    formularies: DataFrame, listings: DataFrame, drug_names: DataFrame
) -> Documents:
    """Build each formulary's document, with its listings sorted by drug name.

    Drug names are long, so they are joined after the shuffle.
    """
    term_cols = ("tier", *RESTRICTION_COLUMNS, *LIMIT_COLUMNS, "selected")

    def add_drug_names(df: DataFrame) -> DataFrame:
        listing = col("listings")
        enriched = with_drug_names(
            df.withColumn("rxcui", listing["rxcui"]), drug_names, enrich
        )
        entry = struct(
            *NAME_SORT_COLUMNS,
            "brand_generic",
            *(listing[c].alias(c) for c in term_cols),
        )
        return enriched.withColumn("listings", when(listing.isNotNull(), entry)).select(
            df.columns
        )

    sections = {"listings": listings.select("formulary_id", "rxcui", *term_cols)}
    return assemble_documents(
        formularies.select("formulary_id"),
        "formulary_id",
        sections,
        widen=add_drug_names,
    )


def flatten_formulary_documents(documents: DataFrame) -> DataFrame:
    """Flatten formulary documents to one row per listing, with its 1-based position."""
    entries = documents.select("*", posexplode("listings").alias("place", "entry"))
    fields = (
        "drug_name",
        "brand_generic",
        "tier",
        *RESTRICTION_COLUMNS,
        *LIMIT_COLUMNS,
        "selected",
    )
    return entries.select(
        "formulary_id",
        "entry.rxcui",
        (col(ENTRY_OFFSET) + col("place") + 1).alias("row_no"),
        *(f"entry.{field}" for field in fields),
    )


def build_county_documents(
    counties: DataFrame, county_plans: DataFrame, plan_order: DataFrame
) -> Documents:
    """Build each county's document, listing the positions of its plans in the plan index."""
    positions = materialize(
        lookup(county_plans, plan_order, "plan_key").select("fips", "plan_idx")
    )
    documents = assemble_documents(counties, "fips", {"plans": positions})
    return documents.with_columns(plans=col("plans.plan_idx"))


def build_overview_document(metrics: DataFrame, selected_drugs: DataFrame) -> Documents:
    """Build the overview document: market metrics and the drugs selected for negotiation."""
    header = metrics.sparkSession.range(1).select()
    drugs = selected_drugs.select(*NAME_SORT_COLUMNS, "n_formularies")
    return _build_single_document(
        "overview", header, figures=metrics, selected_drugs=drugs
    )


def meta_document(
    metrics: DataFrame,
    formulary_order: DataFrame,
    vintage: str | None,
    contract_year: int | None,
) -> Documents:
    """Build the metadata document: run scope, code labels and status vector formulary order."""
    counts = collect_list(struct("item", col("amount").cast("long")))
    header = metrics.filter(col("section") == "totals").agg(
        lit(vintage).cast("string").alias("vintage"),
        lit(contract_year).cast("int").alias("contract_year"),
        map_from_entries(sort_array(counts)).alias("counts"),
        typed_literal(_CODE_LABELS, "map<string,map<string,string>>").alias("labels"),
    )
    document = _build_single_document(
        "meta", header, formulary_order=formulary_order.select("formulary_id")
    )
    return document.with_columns(formulary_order=col("formulary_order.formulary_id"))


def _build_single_document(
    name: str, header: DataFrame, **sections: DataFrame
) -> Documents:
    def with_key(df: DataFrame) -> DataFrame:
        return df.select(lit(name).alias("document"), "*")

    return assemble_documents(
        with_key(header),
        "document",
        {field: with_key(df) for field, df in sections.items()},
    )
