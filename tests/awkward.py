"""Generate copies of the input tables with the edge cases that a valid delivery may contain."""

from __future__ import annotations

import json
import random
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from caregrid.sources.tables import INPUT_LOCATIONS

TABLES = sorted({name for name, _ in INPUT_LOCATIONS.values()})

# Synthetic, deliberately malformed test values.
MALFORMED_VALUES = (
    None,
    "",
    " ",
    " 2 ",
    "\t1",
    "1e1",
    "1e400",
    "-0",
    "+5",
    ".5",
    "5.",
    "0",
    "1",
    "-1",
    "3.0",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "2147483648",
    "1,204",
    "Y",
    "y",
    "null",
    "NA",
    "a|b",
    "a,b",
    '"quoted',
    'in"side',
    "back\\slash\\",
    "two\nlines",
    "return\r\nhere",
    "#note",
    "%",
    "é😀",
    "\x00zero",
    "next\x85line\u2028",
)
EDGE_CASE_IDS = ("", " ", "007", "7", "h1", "a|b", "é😀", '"q', "a/b=c", "#1")

# Non-nullable columns, followed by those that must also stay unique or unchanged.
REQUIRED_COLUMNS = {
    "formulary_listings": ("formulary_id", "rxcui", "contract_year"),
    "plan_info": ("contract_id", "plan_id", "segment_id"),
    "plan_costs": ("contract_id", "plan_id", "segment_id"),
    "insulin_costs": ("contract_id", "plan_id", "segment_id"),
    "plan_drug_files": ("contract_id", "plan_id", "rxcui", "file_kind"),
    "drug_vocabulary": ("rxcui", "sab"),
    "area_files": ("file_kind",),
    "clinicians": ("npi",),
    "provider_services": ("rndrng_npi", "hcpcs_cd"),
    "api_pages": ("dataset", "request"),
    "policy_files": ("article_id", "file_kind"),
    "document_requests": ("doc_kind",),
}
_SEQUENCE_COLUMNS = ("line_no", "page_id", "comparison_id", "request_id")
_PRESERVED_COLUMNS = (
    *_SEQUENCE_COLUMNS,
    "fetched_at",
    "data_year",
    "payload",
    "plan_keys",
)


def write_corrupted_copy(
    source: Path, target: Path, seed: int = 1, rate: float = 0.03
) -> Path:
    """Copy the tables, corrupting a fraction of cells, duplicating some rows and shuffling all."""
    rng = random.Random(seed)
    for name in TABLES:
        original = pq.read_table(source / f"{name}.parquet")
        rows = original.to_pylist()
        has_unique_key = (
            name == "geo_locator" or original.column_names[0] in _SEQUENCE_COLUMNS
        )
        columns = [
            c
            for c in original.column_names[has_unique_key:]
            if c not in _PRESERVED_COLUMNS
        ]
        for row in rows:
            for column in columns:
                if row[column] is not None and rng.random() < rate:
                    row[column] = rng.choice(
                        EDGE_CASE_IDS
                        if column in REQUIRED_COLUMNS.get(name, ())
                        else MALFORMED_VALUES
                    )
            if "payload" in row:
                row["payload"] = _corrupt_payload(row["payload"], rng, rate)
        if not has_unique_key:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target / f"{name}.parquet"
        )
    return target


def write_empty_copy(source: Path, target: Path) -> Path:
    """Write empty tables with the same schemas as the source tables."""
    for name in TABLES:
        schema = pq.read_schema(source / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target / f"{name}.parquet")
    return target


def _corrupt_payload(
    payload: str | None, rng: random.Random, rate: float
) -> str | None:
    def corrupt(value: Any) -> Any:
        if isinstance(value, dict):
            return {k: corrupt(v) for k, v in value.items() if rng.random() > rate / 2}
        if isinstance(value, list):
            return list(map(corrupt, value))
        return rng.choice(MALFORMED_VALUES) if rng.random() < rate else value

    try:
        text = json.dumps(corrupt(json.loads(payload)), ensure_ascii=rng.random() < 0.5)
    except (TypeError, ValueError):
        return payload
    return rng.choice([text] * 12 + [f"\n {text}\r\n", f"{text} trailing", f"{text}]"])
