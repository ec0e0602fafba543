"""Compare secret and PII detection with reference regular expressions. All credentials and identifiers are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from quayside.llm import personal_data, queries, randomness, secret_scan
from tests.llm.corpora import (
    to_multiset,
    corpus,
    make_edge_case_rows,
    generate_text,
    has_python_stage,
)


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(match)))
    )
    return (
        12 <= len(digits(match)) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(float(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def reference_scan(rows, rules):
    for doc_id, text in rows:
        matches = [
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
            for match in filter(is_valid, re.finditer(pattern, text or ""))
        ]
        counts = [
            sum(rule_index == matched_rule for _, matched_rule, _ in matches)
            for rule_index in range(len(rules))
        ]
        yield doc_id, *counts, hashlib.sha256(
            ",".join(span for *_, span in sorted(matches)).encode()
        ).hexdigest()


def generate_random_texts(fragments, count=1200):
    rng = random.Random(11)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def get_matched_values(kind, spans_df, texts):
    return {
        texts[row.doc_id][s.start : s.end]
        for row in spans_df.collect()
        for s in row.spans
        if s.kind == kind
    }


def test_secret_patterns_match_reference(spark):
    fragments = [
        "Token",
        "passwd",
        "API_key",
        "ſecret",
        "AKIA",
        "AB12CD",
        "0123456789abcdef",
        "x7",
        *"==:\"'  \né😀",
    ]
    rows = make_edge_case_rows(
        [
            *generate_random_texts(fragments),
            "f" * 200_000,
            "😀 token=abcdefgh " * 8000,
            "token" + " " * 50_000 + "=",
        ]
    )
    spans_df = secret_scan.find_secrets(corpus(spark, rows))
    assert to_multiset(
        queries.span_report(spans_df, secret_scan.PATTERN_KINDS).drop("spans")
    ) == to_multiset(reference_scan(rows, SECRET_RULES))
    assert not has_python_stage(spans_df)


def test_randomness_tests_distinguish_keys_from_long_words(spark):
    rng = random.Random(12)
    alphabets = list(randomness.ALPHABETS.values())
    keys = {
        "".join(rng.choices(alphabet, k=rng.randint(22, 31)))
        for alphabet in alphabets
        for _ in range(40)
    }
    non_secrets = {
        "internationalizations",
        "AbstractSingletonProxyFactoryBean",
        "THISISASHOUTEDSENTENCEWITHOUTSPACES",
        "usr/local/share/applications",
        "max_connections_per_host_v2",
        "abcdefghijklmnopqrstuvwxyz012345",
        "20260101000000000000000",
        "A1A1A1A1A1A1A1A1A1A1A1A1",
        "-" * 40,
        *(generate_text(rng, 5).replace(" ", "") for _ in range(200)),
    }
    texts = [
        f"é {token}, said {generate_text(rng, 3)}"
        for token in sorted(keys | non_secrets)
    ]
    detected = get_matched_values(
        "random", secret_scan.find_secrets(corpus(spark, list(enumerate(texts)))), texts
    )
    assert detected <= keys and len(detected) > 0.97 * len(keys)


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = ["00110100" * 8, "0123456789abcdef" * 4, "08192a3b4c5d6e7f" * 4]
    p_values_col = randomness.randomness_p_values(
        F.col("text"), randomness.infer_encoding(F.col("text"))
    )
    p_values = dict(
        corpus(spark, list(enumerate(tokens))).select("doc_id", p_values_col).collect()
    )
    assert p_values[0].symbols < 1e-9 and p_values[0].classes < 1e-6
    assert p_values[1].symbols > 0.99 and p_values[1].serial < 1e-6
    assert p_values[2].symbols > 0.99 and p_values[2].runs < 1e-9


def test_pii_patterns_match_reference(spark):
    fragments = [
        "a@b.co",
        "10.0.0.1",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "jo",
        *"@@..+- -_1é😀\n",
    ]
    long_texts = [
        "1 " * 100_000,
        "a@" + "b." * 100_000,
        "x" * 5000 + "@",
        "7" * 3000 + ".1.1.1",
        "é to a@b.co " * 8000,
    ]
    rows = make_edge_case_rows([*generate_random_texts(fragments), *long_texts])
    spans_df = personal_data.find_personal_data(corpus(spark, rows))
    report_df = queries.span_report(spans_df, personal_data.PATTERN_KINDS)
    assert to_multiset(report_df.drop("spans")) == to_multiset(
        reference_scan(rows, PII_RULES)
    )
    assert not has_python_stage(spans_df)


@pytest.mark.parametrize("max_broadcast_patterns", [0, 1000])
def test_bootstrapping_discovers_new_identifiers_from_seeds(
    spark, max_broadcast_patterns
):
    handles = [f"user_{i:03}" for i in range(10)]
    texts = [f"You can reach me: person{i}@example.org today." for i in range(20)]
    texts += [f"Reach me {handle} or not. Account ID = {handle}." for handle in handles]
    texts += [
        "account id ZX-99817",
        "Even ZX-99817 alone.",
        "the 2026-01-05 issue of the paper",
        "the end " * 200,
    ]
    texts += [f"see the 10.0.0.{i} host, version 3.{i}.1-beta" for i in range(10)]
    bootstrap_config = personal_data.BootstrapConfig(
        max_broadcast_patterns=max_broadcast_patterns
    )
    spans_df = personal_data.find_personal_data(
        corpus(spark, list(enumerate(texts))), bootstrap_config
    )
    assert get_matched_values("identifier", spans_df, texts) == {*handles, "ZX-99817"}
    assert spans_df.filter("doc_id = 31").first().spans == [("identifier", 5, 13)]


def test_redaction_replaces_only_matched_spans(spark):
    expected_redactions = {
        "😀 a@b.co﻿, 10.0.0.1": "😀 <EMAIL>﻿, <IP>",
        "1.2.3.4@b.co!": "<EMAIL>!",
        "+1 555 010 9999@b.co é 4111 1111 1111 1111": "<PHONE> é <CARD>",
    }
    documents_df = corpus(spark, make_edge_case_rows(expected_redactions))
    redacted_df = personal_data.redact_personal_data(documents_df)
    assert redacted_df.columns == documents_df.columns
    assert to_multiset(redacted_df) == to_multiset(
        (row[0], expected_redactions.get(row[1], row[1]), *row[2:])
        for row in documents_df.collect()
    )


@pytest.mark.parametrize(
    "query, rules",
    [(queries.secret_spans, SECRET_RULES), (queries.personal_data_spans, PII_RULES)],
)
def test_sample_corpus_matches_reference_and_clean_texts_have_no_spans(
    spark, sample_root, query, rules
):
    data_dir = str(sample_root / "sf0.01")
    rows = queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    actual = query(spark, data_dir).collect()
    assert to_multiset(row[:-1] for row in actual) == to_multiset(
        reference_scan(rows, rules)
    )
    assert all(sum(row[1:-2]) for row in actual if row.spans)


@pytest.mark.parametrize(
    "scan", [secret_scan.find_secrets, personal_data.find_personal_data]
)
def test_empty_input_returns_empty_output(spark, scan):
    assert scan(corpus(spark, [])).isEmpty()
