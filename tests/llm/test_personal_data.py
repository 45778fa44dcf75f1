"""Test rule-based PII detection against Python regexes, plus context learning and redaction.

All addresses and numbers are synthetic.
"""

import random
import re
from collections import Counter, defaultdict
from math import prod

import pytest

from caregrid.llm import queries
from caregrid.llm.personal_data import BootstrapConfig, find_personal_data
from caregrid.llm.spans import redact
from tests.llm.support import (
    BLANK_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    write_tables,
    sha256,
    with_conflicting_columns,
)
from tests.support import rows, table


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_rule_based_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rule_based_spans_match_python_regexes_and_appear_in_output(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        "1",
        "25",
        "0",
        "4111",
        ".",
        ".",
        " ",
        "-",
        "+",
        "@",
        "a",
        "_",
        "é",
        "(",
        "1.2",
    ]
    texts = [
        "🙂 a@b.c_d@e.f, émile.9@mail.example. x@y 10.0.0.255 1.2.3.256 1.2.3.4.5.6.7.8 0001.2.3.4",
        "4111 1111 1111 1111, 4111-1111-1111-1112, 4111 1111 1111 1111 7, +1 (555) 010-9999.",
        "write to a@b.example or " * 3000,
        *("".join(rng.choices(fragments, k=400)) for _ in range(60)),
        *BLANK_TEXTS,
    ]
    data_dir = write_tables(
        tmp_path, documents=with_edge_cases(documents(spark, texts))
    )
    actual = collect_by_id(
        queries.personal_data_spans(spark, data_dir),
        "n_email n_ip n_card n_phone base_sha256 spans",
    )
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        expected_spans, (*summary, actual_spans) = (
            find_rule_based_spans(text or ""),
            actual[doc_id],
        )
        counts = [
            sum(span.startswith(kind) for span in expected_spans) for kind in RULES
        ]
        assert summary == [*counts, sha256(",".join(expected_spans))]
        assert (
            list(filter(set(expected_spans).__contains__, actual_spans.split(",")))
            == expected_spans
        )


def test_bootstrapping_learns_new_formats_and_contexts(scattered):
    texts = [
        "Please ring me on 030 1234 5678 soon",
        "Mobile: 0171-999-888-7",
        "The invoice 2025-000-417 is due",
        "ring me on 4111 1111 1111 1112 soon",
        "7" * 300_000 + " " + "a" * 300_000 + " x@y" + ".z" * 100_000,
        *(f"ring me on +44 20 7946 {n:04} soon" for n in range(60)),
        *(
            f"ring me on 020 5550 {n:04} soon. Mobile: 020-5550-{n:04}"
            for n in range(12)
        ),
        *["The invoice +1 555 010 0000 is due"] * 50,
    ]
    spans_df = find_personal_data(documents(scattered, texts)).filter("doc_id < 5")
    assert rows(spans_df, "doc_id kind start end learned") == [
        (0, "phone", 18, 31, True),
        (1, "phone", 8, 22, True),
        (4, "email", 600_002, 800_005, False),
    ]


def reference_label_propagation(edges, seeds, config):
    """Infer (confidence, kind) for unlabeled instances from (pattern, instance) edges."""
    inferred_labels = {}
    for _ in range(200):
        support, evidence, error_probs = (
            defaultdict(Counter),
            Counter(),
            defaultdict(list),
        )
        for pattern, instance in edges:
            initial_label = (1, seeds[instance]) if instance in seeds else (0, "")
            confidence, kind = inferred_labels.get(instance, initial_label)
            support[pattern][kind] += confidence
            evidence[pattern] += 1 if kind else config.unknown_weight
        for pattern, instance in edges:
            total = evidence[pattern] + config.doubt
            confidence, kind = max(
                (n / total, kind) for kind, n in support[pattern].items()
            )
            if confidence >= config.min_confidence and instance not in seeds:
                error_probs[instance, kind].append(1 - confidence)
        candidates = sorted(
            (1 - prod(probs), kind, i) for (i, kind), probs in error_probs.items()
        )
        inferred_labels = {
            instance: (prob, kind) for prob, kind, instance in candidates
        }
    return inferred_labels


def test_five_hop_propagation_converges_to_reference_and_breaks_ties_by_kind(spark):
    phones = [f"+44 20 7946 {n:04}" for n in range(30)]
    ip_addresses = [f"10.0.0.{n}" for n in range(9)]
    seeds = dict.fromkeys(phones, "phone") | dict.fromkeys(ip_addresses, "ip")
    edges, frontier = [], phones
    for hop, (context, count) in enumerate(zip("abcde", [16, 8, 4, 2, 1])):
        new_phones = [f"020 555{hop} {n:04}" for n in range(count)]
        edges, frontier = (
            edges + [(context, instance) for instance in frontier + new_phones],
            new_phones,
        )
    edges += [("tel", i) for i in [*phones[:9], "999 888 777"]]
    edges += [("host", i) for i in [*ip_addresses, "999 888 777"]]

    config = BootstrapConfig(min_confidence=0.4, doubt=0.5, tolerance=0.02)
    expected = reference_label_propagation(edges, seeds, config)
    assert expected[frontier[0]][1] == expected["999 888 777"][1] == "phone"
    spans_df = find_personal_data(
        documents(spark, map(" ".join, edges)), config
    ).filter("learned")
    assert rows(spans_df, "doc_id kind confidence") == [
        (doc_id, expected[instance][1], pytest.approx(expected[instance][0], abs=0.05))
        for doc_id, (_, instance) in enumerate(edges)
        if instance not in seeds
    ]


def test_logs_when_propagation_does_not_converge(spark, caplog):
    texts = [*(f"tel +44 20 7946 {n:04}" for n in range(20)), "tel 020 5550 0000"]
    find_personal_data(documents(spark, texts), BootstrapConfig(max_iterations=1))
    assert "not settled after 1 iterations" in caplog.text


def test_redact_merges_overlapping_spans(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["\ufeff🙂 abcdef \ufeffgh é", "xy", "clean", None])
    )
    spans = [
        (0, "card", 5, 9),
        (0, "phone", 3, 7),
        (0, "ip", 3, 4),
        (0, "ip", 3, 4),
        (0, "email", 11, 13),
        (1, "ip", 0, 1),
        (1, "ip", 1, 2),
    ]
    redacted_df = redact(
        docs_df, table(spark, "doc_id long, kind string, start int, end int", spans)
    )
    assert redacted_df.columns == docs_df.columns
    assert [text for _, text in rows(redacted_df, "doc_id text")] == [
        "\ufeff🙂 [PHONE] \ufeff[EMAIL] é",
        "[IP][IP]",
        "clean",
        None,
    ]


def test_empty_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=documents(spark, []))
    assert rows(queries.personal_data_spans(spark, data_dir)) == []
