"""Naive reference implementations of the operators, written directly from their definitions."""

from __future__ import annotations

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_source_targets(sizes: dict, weights: dict, max_copies: int = 3) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if per_weight * weights[source] > max_copies * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: per_weight * weights[source] for source in uncapped
            }
        capped |= {source: max_copies * sizes[source] for source in over_cap}


def compute_text_statistics(text: str | None) -> dict[str, int]:
    text_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(text_words, text_words[1:], text_words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(text_words),
        "word_chars": sum(map(len, text_words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def tokens(text: str | None) -> list[str | None]:
    return [*words(lower(text)), None]


def unigram_scores(train_texts: list, texts: list) -> list[tuple[int, int, float]]:
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    train_counts = [[counts[token] for token in tokens(text)] for text in texts]
    return [
        (
            len(c),
            sum(map(bool, c)),
            sum(math.log10((n + 0.5) / smoothed_total) for n in c),
        )
        for c in train_counts
    ]


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _passes_luhn(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(_extract_digits(value)) <= 19 and _passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def shingles(text: str | None, width: int = 5) -> frozenset[str]:
    text_words = words(lower(text))
    return frozenset(
        " ".join(text_words[n : n + width])
        for n in range(max(len(text_words) - width + 1, bool(text_words)))
    )


def find_jaccard_pairs(shingle_sets: dict, min_percent: int = 80) -> dict[tuple, float]:
    postings = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            postings[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in postings.values() for pair in combinations(doc_ids, 2)
    )
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - n
        for (a, b), n in overlaps.items()
    }
    return {
        pair: n / union_sizes[pair]
        for pair, n in overlaps.items()
        if 100 * n >= min_percent * union_sizes[pair]
    }


def find_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def plain_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def find_benchmark_overlaps(
    texts: list, items: list[tuple], window: int = 10
) -> list[tuple[int, int, list[str]]]:
    postings = defaultdict(set)
    for item_id, text in items:
        text_words = plain_words(text)
        for n in range(max(len(text_words) - window + 1, bool(text_words))):
            postings[text_words[n : n + window]].add(str(item_id))
    results, lengths = [], set(map(len, postings))
    for text_words in map(plain_words, texts):
        hits = [
            (n, k)
            for k in lengths
            for n in range(len(text_words) - k + 1)
            if text_words[n : n + k] in postings
        ]
        hit_positions = {n + offset for n, k in hits for offset in range(k)}
        results.append(
            (
                len(text_words),
                len(hit_positions),
                sorted({i for n, k in hits for i in postings[text_words[n : n + k]]}),
            )
        )
    return results


def hash_features(
    text: str | None, max_words: int = 1, n_buckets: int = 10_000
) -> list[int]:
    text_words = plain_words(text)
    widths = range(1, max_words + 1)
    features = (
        " ".join(text_words[n : n + k])
        for k in widths
        for n in range(len(text_words) - k + 1)
    )
    return [zlib.crc32(feature.encode()) % n_buckets for feature in features]


def importance_ranks(
    texts: dict, target_texts, max_words: int = 1, percent: int = 10
) -> dict[int, tuple]:
    buckets = {doc_id: hash_features(text, max_words) for doc_id, text in texts.items()}
    source = Counter(
        bucket for doc_buckets in buckets.values() for bucket in doc_buckets
    )
    target = Counter(
        bucket for text in target_texts for bucket in hash_features(text, max_words)
    )
    source_total = source.total() + 10_000
    target_total = target.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target[b] + 1) * source_total / ((source[b] + 1) * target_total)
            )
        )
        for b in source
    }
    weights = {
        doc_id: sum(map(log_ratios.get, doc_buckets))
        for doc_id, doc_buckets in buckets.items()
    }

    def score(doc_id: int) -> int:
        id_hash = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        return weights[doc_id] + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )

    eligible = sorted(
        (n for n in texts if len(plain_words(texts[n])) >= 20),
        key=lambda n: (-score(n), n),
    )
    ranks = {
        doc_id: rank
        for rank, doc_id in enumerate(eligible[: percent * len(eligible) // 100], 1)
    }
    return {
        doc_id: (
            len(buckets[doc_id]),
            weights[doc_id],
            score(doc_id),
            ranks.get(doc_id),
        )
        for doc_id in texts
    }


def build_prefix_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple((role or "", text or "") for role, text in conversations[conv_id])
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    nodes = []
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        nodes.append(
            (
                *(
                    conv_ids[0],
                    len(prefix),
                    ids_by_prefix[prefix[:-1]][0] if prefix else None,
                    len(conv_ids),
                ),
                *(
                    child_counts[prefix],
                    sum(not child_counts[other] for other in subtree),
                ),
                sum(
                    (len(ids_by_prefix[other]) - 1) * len(words(other[-1][1]))
                    for other in subtree
                    if other
                ),
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return nodes


def simhash(text: str | None, width: int = 3) -> int:
    text_words = words(lower(text))
    ngrams = (
        " ".join(text_words[n : n + width])
        for n in range(max(len(text_words) - width + 1, bool(text_words)))
    )
    hashes = [f"{xxhash.xxh64_intdigest(ngram.encode(), 42):064b}" for ngram in ngrams]
    return sum(
        1 << 63 - n
        for n, bits in enumerate(zip(*hashes))
        if 2 * bits.count("1") > len(hashes)
    )


def hamming_links(fingerprints: dict, radius: int = 2) -> dict[tuple, int]:
    distances = {
        (a, b): ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        for a, b in combinations(sorted(fingerprints), 2)
    }
    return {
        pair: distance for pair, distance in distances.items() if distance <= radius
    }


def fit_decision_list(
    examples: list[tuple[dict, bool]], min_coverage: int = 4
) -> list[list[tuple]]:
    """Learn positive-class rules of ``(feature, above, threshold)`` conditions by exhaustive threshold search."""

    def grow_rule(rows: list) -> list[tuple]:
        n_positive = sum(label for _, label in rows)
        if n_positive in (0, len(rows)):
            return []

        def foil_gain(condition: tuple) -> float:
            labels = [
                label for features, label in rows if matches_rule([condition], features)
            ]
            return sum(labels) * math.log2(
                max(sum(labels), 1) / len(labels) / (n_positive / len(rows))
            )

        conditions = [
            (name, above, (low + high) / 2)
            for name in rows[0][0]
            for above in (False, True)
            for low, high in pairwise(sorted({features[name] for features, _ in rows}))
        ]
        best = max(conditions, key=foil_gain, default=None)
        return (
            [best, *grow_rule([row for row in rows if matches_rule([best], row[0])])]
            if best and foil_gain(best) > 0
            else []
        )

    def net_coverage(rule: list[tuple], rows: list) -> int:
        return sum(
            1 if label else -1
            for features, label in rows
            if matches_rule(rule, features)
        )

    for fold in range(3):
        held_out, unpruned = examples[fold::3], grow_rule(
            [row for n, row in enumerate(examples) if n % 3 != fold]
        )
        rule = max(
            (unpruned[: n + 1] for n in range(len(unpruned))),
            key=lambda prefix: net_coverage(prefix, held_out),
            default=[],
        )
        labels = [label for features, label in examples if matches_rule(rule, features)]
        if (
            rule
            and net_coverage(rule, held_out) > 0
            and sum(labels) >= max(min_coverage, 2 * len(labels) / 3)
        ):
            return [
                rule,
                *fit_decision_list(
                    [row for row in examples if not matches_rule(rule, row[0])],
                    min_coverage,
                ),
            ]
    return []


def matches_rule(rule: list[tuple], features: dict) -> bool:
    return all((features[name] > threshold) == above for name, above, threshold in rule)
