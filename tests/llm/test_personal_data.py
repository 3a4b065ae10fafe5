"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cinefold.llm.personal_data import find_personal_data, redact
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    with_conflicting_columns,
)

PHONES = [f"Please call me +1 555 010 {n:04d} today." for n in range(40)]


def learned(spark, texts, **options) -> list[list[tuple[str, str]]]:
    spans_by_doc = collect_by_doc_id(
        find_personal_data(make_documents(spark, texts), **options), "spans"
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in spans if s.learned]
        for text, spans in zip(texts, spans_by_doc)
    ]


def test_well_formed_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = "a @ . - _ + ( ) 1 25 256 007 b.c 1.2.3 4111111111111111 +49 555 é \U0001f600".split()
    fragments += [" "] * 3
    texts = [
        *EDGE_CASE_TEXTS[:-2],
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8 0000000000001.2.3.4 99999999999.1.1.1",
        "4111 1111-1111 1111, 4111  1111 1111 1111, 4111111111111112, +123456789 +12345678",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)),
    ]
    for text, spans in zip(
        texts,
        collect_by_doc_id(find_personal_data(make_documents(spark, texts)), "spans"),
        strict=True,
    ):
        seed_spans = [
            (s.kind, s.start, s.end) for s in spans if not s.learned and s.kind != "key"
        ]
        assert sorted(seed_spans) == sorted(brute_force.find_pii_spans(text)), text


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 500_000 + " 1",
        "1" * 500_000,
        "1 " * 200_000,
        "a." * 200_000 + "@",
        "é a@b.c" * 30_000,
    ]
    pii_df = find_personal_data(make_documents(spark, texts))
    redacted = collect_by_doc_id(
        pii_df.withColumn("text", redact(F.col("text"), F.col("spans"))), "text"
    )
    assert redacted == [*texts[:-1], "é <EMAIL>" * 30_000]


def test_learned_patterns_detect_identifiers_in_unknown_formats(spark):
    texts = [
        "Or call me (555) 010-9999!",
        "Again: (555) 010-9999",
        "Built 2024-01-05, so call me maybe",
    ]
    actual = learned(spark, texts + PHONES)
    assert actual[:3] == [
        [("phone", "(555) 010-9999")],
        [("phone", "(555) 010-9999")],
        [],
    ]
    assert not any(actual[3:])


@pytest.mark.parametrize("hops, expected", [(1, []), (2, [("phone", "77/1234")])])
def test_learned_identifiers_bootstrap_additional_patterns(spark, hops, expected):
    bootstrap_texts = [
        f"call me 010-{n:04d}. Desk line 010-{n:04d}." for n in range(12)
    ]
    assert (
        learned(
            spark,
            ["Desk line 77/1234", *bootstrap_texts, *PHONES],
            hops=hops,
            min_confidence=0.5,
        )[0]
        == expected
    )


def test_rejects_generic_and_single_value_patterns(spark):
    generic_texts = [
        f"one of the {value}"
        for n in range(20)
        for value in (f"u{n}@example.com", f"10.0.0.{n}")
    ]
    assert not any(
        learned(
            spark,
            ["one of the 123456", "call me 123457", *generic_texts, *PHONES[:1] * 50],
        )
    )


def test_detects_adjacent_numbers(spark):
    first_card = "4111111111111111"
    second_card = "5555 5555 5555 4444"
    phone = "+1 (555) 010-4081"
    texts = [
        f"{first_card} {second_card}",
        f"{phone} 203.0.113.204",
        f"{first_card} or {phone} now",
        "4111111111111112 1",
    ]
    assert learned(spark, texts) == [
        [("card", first_card), ("card", second_card)],
        [("phone", phone)],
        [],
        [],
    ]


def test_learns_new_pii_kind_from_extra_seeds(spark):
    seeds = spark.createDataFrame(
        [(f"CU-{n:05d}", "customer") for n in range(9)], "value string, kind string"
    )
    actual = learned(
        spark, [f"Customer no: CU-{n:05d}" for n in range(10)], extra_seeds=seeds
    )
    assert actual[-1] == [("customer", "CU-00009")]


def test_redaction_handles_edge_case_rows(spark):
    key = "0123456789abcdef" * 2
    cases = [
        (
            1,
            "\U0001f600 a@example.com\ufeff, 10.0.0.1",
            "\U0001f600 <EMAIL>\ufeff, <IP>",
        ),
        (1, f'token = "{key}"', 'token = "<KEY>"'),
        (None, "to root@10.0.0.1.example.com now", "to <EMAIL> now"),
        (None, None, None),
        (2, "", ""),
    ] * 2
    docs = with_conflicting_columns(
        spark.createDataFrame(cases, "doc_id long, text string, expected string")
    )
    pii_df = find_personal_data(docs, out="found")
    assert pii_df.columns == [*docs.columns, "found"]
    assert "Python" not in pii_df._jdf.queryExecution().executedPlan().toString()
    assert_rows(
        pii_df.select("doc_id", "text", redact(F.col("text"), F.col("found"))), cases
    )
    assert find_personal_data(docs.limit(0)).count() == 0


def test_trusted_patterns_detect_short_long_and_digit_free_identifiers(spark):
    long_identifier = "x" * 300 + "7"
    logins = [f"Log in as user{n}@example.com, from home." for n in range(40)]
    texts = [
        "Do call me 48213!",
        f'\u0130 "Log in as" {long_identifier}',
        "log in as Jane_Doe.",
        "Log in as home",
        "Jane_Doe 48213",
    ]
    actual = learned(spark, texts + logins + PHONES)
    assert actual[:3] == [
        [("phone", "48213")],
        [("email", long_identifier)],
        [("email", "Jane_Doe")],
    ]
    assert not any(actual[3:])


def test_pattern_matching_arbitrary_words_detects_nothing(spark):
    addresses = [f"one of the u{n}@example.com" for n in range(20)]
    assert not any(
        learned(
            spark, addresses + [f"one of the {'ab'[n % 2] * n}" for n in range(1, 30)]
        )
    )


def test_extra_seeds_do_not_require_digits(spark):
    names = [
        "annlee",
        "bobray",
        "cyfox",
        "deemay",
        "edkim",
        "fayorr",
        "gusbell",
        "halcho",
        "ivyng",
    ]
    seeds = spark.createDataFrame(
        [(name.title(), "user") for name in names], "value string, kind string"
    )
    actual = learned(
        spark,
        [f"Posted by user {name}" for name in (*names, "janedoe")],
        extra_seeds=seeds,
    )
    assert actual == [[("user", name)] for name in (*names, "janedoe")]


def test_fully_redacts_adjacent_numbers_and_preserves_commit_hashes(spark):
    cases = {
        "call +1 415 555 01 23 4111 1111 1111 1111 ok": "call <PHONE> <CARD> ok",
        "call +1 415 555 0123 4111 1111 1111 1111 ok": "call <PHONE> <CARD> ok",
        f"commit {'9f3a' * 10}, api key: {'7b' * 16}": f"commit {'9f3a' * 10}, api key: <KEY>",
    }
    pii_df = find_personal_data(make_documents(spark, list(cases)))
    assert collect_by_doc_id(
        pii_df.withColumn("text", redact(F.col("text"), F.col("spans"))), "text"
    ) == [*cases.values()]
