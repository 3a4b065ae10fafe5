"""Tests comparing SimHash fingerprints, pairs and groups with brute force, including oversized buckets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cinefold.llm import simhash
from cinefold.llm.simhash import (
    fingerprint,
    find_hamming_pairs,
    deduplicate_by_group,
    simhash_groups,
)
from cinefold.scratch import materialize
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def generate_clustered_fingerprints() -> list[int]:
    """Generate fingerprints within a few bits of several cluster centres to simulate near-duplicates."""
    rng, fingerprints = random.Random(5), set()
    for centre in (0, 2**64 - 1, 2**63, rng.getrandbits(64)):
        flippable_bits = [0, 31, 32, 63, *rng.sample(range(64), 10)]
        for _ in range(200):
            fingerprints.add(
                centre
                ^ sum(
                    {1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 5))}
                )
            )
    return sorted(map(signed, fingerprints))


def test_fingerprints_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", *(generate_text(n, n) for n in range(30))]
    actual = collect_by_doc_id(
        make_documents(spark, texts).withColumn("bits", fingerprint(F.col("text"))),
        "bits",
    )
    assert actual == [signed(brute_force.simhash(text)) for text in texts]


@pytest.mark.parametrize(
    ("radius", "max_bucket"), [(0, 256), (1, 8), (2, 10_000), (2, 2), (3, 40), (4, 256)]
)
def test_hamming_pairs_match_brute_force(spark, radius, max_bucket):
    fingerprints = generate_clustered_fingerprints()
    df = materialize(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    )
    expected = brute_force.hamming_links(dict(zip(fingerprints, fingerprints)), radius)
    assert_rows(
        find_hamming_pairs(df, radius, max_bucket),
        [(*pair, distance) for pair, distance in expected.items()],
    )


def test_groups_near_duplicates_transitively(spark):
    words = generate_text(3, 900).split()
    texts = [" ".join(words[n : n + 800]) for n in range(0, 100, 2)] + [
        generate_text(n, 50) for n in range(20)
    ]
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    components = brute_force.find_connected_components(
        fingerprints, brute_force.hamming_links(fingerprints)
    )
    assert any(
        (fingerprints[n] ^ fingerprints[component_id]).bit_count() > 2
        for n, component_id in components.items()
    )
    assert_rows(
        simhash_groups(make_documents(spark, texts)).select("id", "component_id"),
        components.items(),
    )


def test_handles_null_ids_duplicate_rows_and_blank_texts(spark):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a.upper()),
        (None, text_a),
        (None, text_b),
        (3, None),
        (2, " "),
        (4, ""),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    groups = simhash_groups(docs)
    expected = [(5, 5), (5, 5), (9, 5), (None, 5), (None, None), (3, 2), (2, 2), (4, 2)]
    assert_rows(groups.select("id", "component_id"), expected)
    deduplicated_df = deduplicate_by_group(docs, groups)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, text_a), (5, text_a), (None, text_b), (2, " ")],
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(make_documents(spark, [])).count() == 0
