"""Test the corpus pipeline end to end with one synthetic case per stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    BLANK_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    write_tables,
    prose,
    sha256,
)
from tests.support import rows, table


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    benchmark_text = prose(rng, 30)
    original_text = prose(rng, 200)
    clean_texts = {doc_id: prose(rng, 60) for doc_id in range(200)}
    toxic_texts = {
        doc_id: f"{prose(rng, 60)} grumbleworm" for doc_id in range(200, 250)
    }
    stage_cases = {
        300: f"{original_text} grumbleworm grumbleworm",
        301: original_text,
        302: f"{original_text} more",
        303: original_text.upper(),
        304: f"{prose(rng, 40)} {benchmark_text[:200]}",
        305: "Write to ann@mail.example today",
        306: prose(rng, 30_000),
        307: "Log in with password = madeUpForTheTest1 or q8ZxT2mWv9LcR4yHn7BdK3sF now",
        **dict(enumerate(BLANK_TEXTS * 2, start=310)),
    }
    labels = [(doc_id, int(doc_id in toxic_texts)) for doc_id in range(240)]
    data_dir = write_tables(
        tmp_path,
        documents=with_edge_cases(
            documents(spark, clean_texts | toxic_texts | stage_cases)
        ),
        labels=table(spark, "doc_id long, toxic int", labels),
        benchmark=table(spark, "item_id long, text string", [(1, benchmark_text)]),
    )
    expected = clean_texts | {
        i: text for i, text in stage_cases.items() if i not in (300, 302, 303, 304)
    }
    expected[305] = "Write to [EMAIL] today"
    expected[307] = "Log in with [ASSIGN] or [RANDOM] now"
    assert collect_by_id(corpus_pipeline.run(spark, data_dir), "decoded_sha256") == {
        doc_id: (sha256(text or ""),) for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    "name", ["near_duplicates", "decontamination", "personal_data"]
)
def test_downstream_stage_handles_edge_case_rows_in_isolation(
    spark, small_tables, name
):
    docs_df = documents(
        spark, ["a plain text", prose(random.Random(1), 30_000), *BLANK_TEXTS]
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_edge_cases(docs_df), small_tables
    )
    assert rows(result_df) == rows(docs_df)


def test_all_stages_accept_empty_table_and_filters_preserve_schema(spark, small_tables):
    empty_df = documents(spark, [])
    *filtered_dfs, final_df = (
        stage(spark, empty_df, small_tables) for _, stage in corpus_pipeline.STAGES
    )
    assert [(df.dtypes, rows(df)) for df in filtered_dfs] == [(empty_df.dtypes, [])] * 4
    assert rows(final_df) == []
