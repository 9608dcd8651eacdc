"""Test PII detection against a Python regex reference. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter

from tests.llm.support import documents, with_edge_case_rows
from tests.support import create_df, get_physical_plan
from tideledger.llm import pii

CARD = "4111 1111 1111 1111"
REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def extract_digits(text):
    return [int(digit) for digit in text if digit.isdigit()]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit << index % 2, 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (regex, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]


def test_rule_based_spans_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        *"a_@..-+ (0😀é\n",
        "255",
        "256",
        "0001",
        "1.2",
        "a@b.c",
        "1.2.3.4",
        CARD,
        "+1 (555) 010-0199",
    ]
    rows = with_edge_case_rows(
        (n, "".join(rng.choices(fragments, k=rng.randrange(14)))) for n in range(3_000)
    )
    spans_df = pii.find_personal_data(documents(spark, rows))
    result = spans_df.collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert [
            span[:3] for span in row.spans if span.kind in REFERENCE_RULES
        ] == reference_spans(row.text), row.text
    assert "Python" not in get_physical_plan(spans_df)


def test_redact_handles_long_runs_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000,
        "a." * 150_000,
        "1 " * 150_000,
        "x@" + "y." * 100_000,
        "é 1.2.3.4 " * 20_000,
    ]
    redacted = (
        pii.redact(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.text for row in redacted] == [
        *texts[:4],
        "[EMAIL].",
        "é [IP] " * 20_000,
    ]


def test_bootstrapping_discovers_identifiers_over_multiple_passes(spark):
    texts = [f"write to user{n}@example.org" for n in range(40)] + [
        f"Write to handle_{n}" for n in range(12)
    ]
    texts += [f"ping handle_{n}" for n in range(12)] + [
        "ping second_hop",
        "met handle_3 today",
    ]
    texts += [f"see part_{n}00" for n in range(20)] + [
        f"see user{n}@example.org" for n in range(5)
    ]
    texts += ["once user1@example.org"] * 50 + ["once not_proved"]
    docs_df = documents(spark, enumerate(texts))

    def count_identifiers(passes):
        rows = pii.find_personal_data(
            docs_df, pii.BootstrapConfig(passes=passes)
        ).collect()
        return Counter(
            row.text[s.start : s.end]
            for row in rows
            for s in row.spans
            if s.kind == "identifier"
        )

    first_pass_counts = Counter(
        [*(f"handle_{n}" for n in range(12))] * 2 + ["handle_3"]
    )
    assert count_identifiers(1) == first_pass_counts
    assert count_identifiers(3) == first_pass_counts + Counter(["second_hop"])


def test_custom_seeds_bootstrap_similar_identifiers(spark):
    docs_df = documents(
        spark, [(n, f"Customer no. K-{n:05d}, order 123456") for n in range(10)]
    )
    seeds_df = create_df(
        spark,
        "value string, kind string",
        [(f"K-{n:05d}", "customer") for n in range(7)] + [(None, None)],
    )
    assert {row.text for row in pii.redact(docs_df, known=seeds_df).collect()} == {
        "Customer no. [IDENTIFIER], order 123456"
    }


def test_redact_merges_overlapping_spans_and_preserves_other_text(spark):
    bom = chr(0xFEFF)
    expected = {
        f"{bom}😀 a@b.example{bom} and {CARD}.": f"{bom}😀 [EMAIL]{bom} and [CARD].",
        "root@10.0.0.1+1 555 010 0199": "[EMAIL][PHONE]",
        "nothing in version 2.0": "nothing in version 2.0",
        "": "",
        None: None,
    }
    redacted = (
        pii.redact(documents(spark, enumerate(expected))).orderBy("doc_id").collect()
    )
    assert [row.text for row in redacted] == list(expected.values())
    assert pii.redact(documents(spark, [])).collect() == []
