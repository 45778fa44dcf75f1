"""Brand versus generic formulary coverage by molecule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count_if,
    lower,
    split,
    transform,
)

from caregrid.functions.columns import fill_null
from caregrid.functions.numbers import percent
from caregrid.functions.text import is_not_blank
from caregrid.operators.joins import enrich, lookup
from caregrid.operators.lineage import materialize
from caregrid.operators.rows import row_count

# Term types for packs, whose names list multiple products.
PACK_TYPES = ("GPCK", "BPCK")
_DRUG_CLASSES = ("generic", "brand")


def extract_molecule(drug_name: str) -> Column:
    """Extract ingredients without strengths: 'Abc 2 MG / Def 5 MG Tablet' gives 'abc / def'."""
    ingredients = split(lower(drug_name), " / ")
    return array_join(
        transform(ingredients, lambda part: split(part, " [0-9]", 2)[0]), " / "
    )


def compute_brand_generic_coverage(
    drug_names: DataFrame, listings: DataFrame, formularies: DataFrame
) -> DataFrame:
    """Compute the percentage of ``formularies`` listing each molecule as a generic and as a brand.

    Only molecules available in both forms are included. ``listings`` may be product rows: each
    formulary is counted once, regardless of how many strengths it lists.
    """
    is_class = {name: col("brand_generic") == name for name in _DRUG_CLASSES}
    classified = drug_names.filter(
        col("brand_generic").isin(*_DRUG_CLASSES) & ~col("tty").isin(*PACK_TYPES)
    )
    drugs = classified.select(
        "rxcui", "brand_generic", extract_molecule("drug_name").alias("molecule")
    )
    drugs = materialize(drugs.filter(is_not_blank("molecule")))
    eligible_molecules = (
        drugs.groupBy("molecule")
        .agg(
            *(count_if(is_class[name]).alias(f"{name}_drugs") for name in _DRUG_CLASSES)
        )
        .filter((col("generic_drugs") > 0) & (col("brand_drugs") > 0))
    )

    eligible_drugs = lookup(drugs, eligible_molecules, "molecule", "left_semi")
    has_generic, has_brand = map(col, _DRUG_CLASSES)
    formulary_counts = (
        enrich(listings, eligible_drugs, "rxcui", "inner")
        .groupBy("molecule", "formulary_id")
        .agg(*(bool_or(is_class[name]).alias(name) for name in _DRUG_CLASSES))
        .groupBy("molecule")
        .agg(
            *(count_if(name).alias(f"n_{name}") for name in _DRUG_CLASSES),
            count_if(has_generic & ~has_brand).alias("n_generic_only"),
            count_if(has_brand & ~has_generic).alias("n_brand_only"),
        )
    )
    n_formularies = row_count(formularies)
    return eligible_molecules.join(formulary_counts, "molecule", "left").select(
        *eligible_molecules.columns,
        *(
            percent(fill_null(f"n_{name}", 0), n_formularies).alias(f"{name}_pct")
            for name in _DRUG_CLASSES
        ),
        *(
            fill_null(f"n_{name}_only", 0).alias(f"n_{name}_only")
            for name in _DRUG_CLASSES
        ),
    )
