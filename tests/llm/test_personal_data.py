"""Tests for PII detection and redaction. All addresses, numbers and usernames are synthetic."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    read_sample_rows,
)
from tripflow.llm.personal_data import find_personal_data, redact
from tripflow.llm.queries import personal_data_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return tuple(
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    )


def find_identifiers(spark, texts, **options):
    rows = find_personal_data(
        make_documents_df(spark, enumerate(texts)), **options
    ).collect()
    return {
        texts[row.doc_id][start:end]
        for row in rows
        for kind, start, end in row.spans
        if kind == "identifier"
    }


def test_sample_corpus_matches_reference_regexes(spark, data_root, sample_dir):
    texts = dict(read_sample_rows(data_root))
    rows = personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.spans for row in rows
    )
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)


def test_edge_case_and_fuzzed_documents_match_reference_regexes(spark, no_broadcasts):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "_",
        "+",
        "-",
        " ",
        "😀",
        "1.2.3",
        "0255",
        "256",
        "4111111111111111",
        "+1 (555) 0100",
    ]
    documents = [row for row in make_edge_case_documents() if row[0] != 13]
    documents += [
        (rng.choice([None, *range(300)]), "".join(rng.choices(fragments, k=12)))
        for _ in range(500)
    ]
    documents += documents[-20:]
    rows = find_personal_data(make_documents_df(spark, documents)).collect()
    actual = Counter(
        (
            row.doc_id,
            tuple(tuple(span) for span in row.spans if span.kind in REFERENCE_PATTERNS),
        )
        for row in rows
    )
    assert actual == Counter(
        (doc_id, reference_spans(text)) for doc_id, text in documents
    )


def test_long_repetitive_text_avoids_stack_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 500_000 + " x@y.z",
        "1 " * 200_000,
        "1" * 500_000,
        "a@b" + ".c" * 100_000,
        "a." * 200_000 + " _",
    ]
    rows = (
        find_personal_data(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans for row in rows] == [
        [("email", 500_001, 500_006)],
        [],
        [],
        [("email", 0, 200_003)],
        [],
    ]


def test_empty_corpus(spark):
    assert find_personal_data(make_documents_df(spark, [])).count() == 0


def test_bootstraps_identifiers_from_seeds_through_patterns_each_round(spark):
    usernames = [f"user_{letter}" for letter in "abcdef"]
    texts = [f"Reach me at p{i}@example.org" for i in range(8)]
    texts += [f"reach me at: {name}" for name in usernames]
    texts += [f"my login is {name}" for name in [*usernames, "zed_99"]]
    texts += (
        [f"see the p{i}@example.org" for i in range(8)]
        + ["see the model_7"]
        + ["see the sea"] * 20
    )
    texts += (
        ["we met at gate_12"]
        + ["it is at home"] * 30
        + ["ping 10.0.0.1"] * 50
        + ["ping host_1"]
    )
    assert find_identifiers(spark, texts, rounds=1) == set(usernames)
    assert find_identifiers(spark, texts, rounds=2) == {*usernames, "zed_99"}


def test_accepts_custom_seeds(spark):
    texts = [f"patient number PN-{i:05d}." for i in range(9)] + ["order OR-00001"]
    seeds = ["PN-00001", "PN-00002", "PN-00003"]
    assert find_identifiers(spark, texts, seeds=seeds) == {
        f"PN-{i:05d}" for i in range(9)
    }


def test_cue_word_requires_high_precision_but_no_seeds(spark):
    texts = [f'password = "hunter_{i}"' for i in range(4)]
    texts += [f"token tok_{i}" for i in range(4)] + ["a token of thanks"] * 9
    assert find_identifiers(spark, texts, rounds=1) == {f"hunter_{i}" for i in range(4)}


def test_redacts_overlapping_and_adjacent_spans(spark):
    spans = [("email", 9, 11), ("card", 3, 9), ("phone", 2, 6)]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    df = spark.createDataFrame(
        [("😀 0123456ab é", spans), ("clean", []), (None, [])], schema
    )
    redacted = df.select(redact(F.col("text"), F.col("spans"))).collect()
    assert redacted == [("😀 [phone][email] é",), ("clean",), (None,)]


def test_redaction_matches_reference_for_random_spans_and_large_span_list(spark):
    rng = random.Random(0)
    cases = [
        ("é a@b.c " * 50_000, [("email", 8 * i + 2, 8 * i + 7) for i in range(50_000)])
    ]
    for _ in range(300):
        starts = rng.choices(range(16), k=rng.randrange(6))
        spans = [
            (rng.choice(list(REFERENCE_PATTERNS)), start, start + rng.randint(1, 5))
            for start in starts
        ]
        cases.append(("".join(rng.choices("ab é😀\0\ufeff\ufffe", k=20)), spans))
    expected = []
    for text, spans in cases:
        segments, max_end = [], 0
        for start, end, kind in sorted(
            (start, end, kind) for kind, start, end in spans
        ):
            if start >= max_end:
                segments.append(f"{text[max_end:start]}[{kind}]")
            max_end = max(max_end, end)
        expected.append("".join(segments) + text[max_end:])
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    df = spark.createDataFrame(
        [*cases, (None, [("ip", 0, 1)]), ("not searched", None)], schema
    )
    redacted = [
        text for (text,) in df.select(redact(F.col("text"), F.col("spans"))).collect()
    ]
    assert redacted == [*expected, None, None]
