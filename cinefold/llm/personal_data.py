"""Detect and redact personal data (PII) by bootstrapping from validated seeds. Native Spark only.

Seeds are validated email addresses, IP addresses, card and phone numbers, and secret keys preceded
by a keyword. Any other token that looks like an identifier is a candidate. The words around seeds
and candidates form context patterns, such as ``call me _`` or ``at _ today``, and patterns and
instances form a bipartite graph. Confidence propagates iteratively from known instances to their
patterns, and from those patterns to new instances (Agichtein and Gravano, "Snowball", DL 2000). This
detects numbers and keys from their context even when no rule covers their format.

Finally, any word in the slot of a trusted pattern becomes a candidate, regardless of its length or
whether it has digits. This catches PINs and usernames, which have no recognisable format.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinefold.functions.names import column
from cinefold.llm.spans import extract_spans, bind_once, prefix_scan, span
from cinefold.llm.tables import add_lookup_column, row_key
from cinefold.operators.skew import Salting, salted_join
from cinefold.scratch import materialize, snapshot

SPANS_TYPE = "array<struct<start: int, end: int, kind: string, learned: boolean, confidence: double>>"

CONTEXT_CHARS = 64
# Shorter values recur by chance, so they are only detected in trusted slots and add no pattern confidence.
MIN_CANDIDATE_CHARS = 6
MAX_BROADCAST_BYTES = 32 << 20
# Negative pseudo-counts added to each pattern, so a few chance matches cannot make it trusted.
CONFIDENCE_SMOOTHING = 2
# Fraction of a pattern's confidence that an instance inherits. Limits long propagation chains.
DAMPING = 0.95

# A token is a word with optional inner punctuation, or any other character except whitespace and quotes.
_CONTEXT_TOKEN = r"""[\p{L}\p{N}]++(?:[_.@/-][\p{L}\p{N}]++)*+|[^\s"']"""
_SPACED_TOKEN = rf"""\G[\s"']*+(?:{_CONTEXT_TOKEN})"""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), compute_luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.when(F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0)


@dataclass(frozen=True)
class Format:
    """A rule accepting leftmost, non-overlapping ``pattern`` matches that pass ``valid``.

    If ``cue`` is set, it must match the preceding text. Every accepted match contains a digit or an @.
    """

    pattern: str
    valid: Callable[[Column], Column] = F.isnotnull
    cue: str | None = None

    def accepts(self, value: Column, left_context: Column) -> Column:
        has_cue = (
            F.right(left_context, F.lit(CONTEXT_CHARS)).rlike(self.cue)
            if self.cue
            else F.lit(True)
        )
        return self.valid(value) & has_cue


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
SEED_FORMATS = {
    "email": Format(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": Format(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": Format(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": Format(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    # Commit hashes and checksums have the same format, so require a preceding keyword.
    "key": Format(
        r"(?<!\w)[0-9a-f]{32,}+(?!\w)",
        lambda value: value.rlike("[0-9]") & value.rlike("[a-f]"),
        cue=r"(?i)(?:key|token|secret|passw(?:or)?d|bearer|credential|auth)s?(?:\W+\w+)?\W*\z",
    ),
}
# Adjacent numbers match as a single value that is too long for its format. These patterns match them
# separately: cards from either end of the run, and a phone number up to the next card or IP address.
_CARD = r"(?:[0-9]{13,19}+|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])"
_PHONE_GROUP = (
    rf"[\x20().-]{{1,2}}+(?!{_CARD}|(?:[0-9]{{1,3}}\.){{3}}[0-9])[0-9]{{1,6}}+(?![\w@])"
)
FRAGMENT_FORMATS = (
    ("card", Format(rf"(?<![0-9]){_CARD}", _is_card_number)),
    ("card", Format(rf"(?<![0-9]){_CARD}(?![\x20-][0-9])", _is_card_number)),
    (
        "phone",
        Format(
            rf"\+[0-9](?:[\x20().-]{{0,2}}+[0-9]){{8}}[0-9]{{0,6}}+(?![0-9])(?:{_PHONE_GROUP}){{0,3}}"
        ),
    ),
)
# Groups of digits, or a single token containing a digit or an @ (inner dots, slashes and hyphens allowed).
CANDIDATE_FORMAT = Format(
    r"(?<![\p{L}\w@])(?:\(?[0-9]++(?:[ ()./-]{1,2}[0-9]++(?![\w@]))++"
    r"|(?=[A-Za-z_./-]{0,64}+[0-9@])[\w@]++(?:[./-][\w@]++)*+)",
    lambda value: (F.length(value) >= MIN_CANDIDATE_CHARS) & value.rlike("[0-9@]"),
)


def find_personal_data(
    docs: DataFrame,
    *,
    extra_seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    hops: int = 3,
    min_slot_share: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
    out: str = "spans",
) -> DataFrame:
    """Add or replace ``out`` with PII spans (``start, end, kind, learned, confidence``), sorted by start.

    Every seed match is kept with confidence 1, even if it overlaps a seed of another kind. Learned
    spans never overlap a seed; they include valid numbers that are adjacent to another number.
    ``extra_seeds`` supplies additional known ``value, kind`` pairs, such as customer numbers. ``hops``
    is the maximum number of propagation iterations. To avoid flagging common words, a candidate word
    is accepted only if at least ``min_slot_share`` of its occurrences are in trusted slots.

    Null or empty text has no spans, and empty input gives empty output. The graph counts distinct
    values, so duplicate rows and texts get the same spans and do not bias patterns. IDs may be null or
    duplicated. Very long texts are scanned in full and use about 30 times their size in memory.
    """
    key = row_key(id_col, text_col)
    texts = docs.select(key.alias("key"), column(text_col).alias("text"))
    mentions = materialize(find_mentions(texts))
    seeds = mentions.select("value", F.coalesce("kind", "fragment").alias("kind"))
    edges = mentions.select("value", F.explode("patterns").alias("pattern"))
    if extra_seeds is not None:
        user_seeds = (
            extra_seeds.dropna()
            .groupBy(F.lower("value").alias("value"))
            .agg(F.max("kind").alias("kind"))
        )
        user_matches = materialize(
            _join_lookup(_tokenize_with_context(texts), user_seeds, "value")
        )
        seeds = seeds.union(user_seeds)
        edges = edges.union(user_matches.select("value", F.explode("patterns")))
    # A pattern must contain at least one letter.
    edges = materialize(edges.filter(F.col("pattern").rlike(r"\p{L}")).distinct())
    patterns, instances = bootstrap_patterns(edges, seeds, min_confidence, hops)

    seed_spans = mentions.filter("kind IS NOT NULL").selectExpr(
        "*", "false AS learned", "1D AS confidence"
    )
    candidates = (
        mentions.filter("kind IS NULL").drop("kind").withColumn("learned", F.lit(True))
    )
    priority_spans = seed_spans.unionByName(
        salted_join(candidates, instances, "value", by="key")
    )
    words = _find_candidate_words(
        texts, patterns, edges, min_confidence, min_slot_share
    )
    if extra_seeds is not None:
        words = words.join(user_seeds, "value", "left_anti")
        words = words.unionByName(
            user_matches.withColumn("confidence", F.lit(1.0)), allowMissingColumns=True
        )
    words = words.withColumns({"learned": F.lit(True), "yields": F.lit(True)})
    spans = _drop_overlapping_spans(
        priority_spans.unionByName(words, allowMissingColumns=True), F.isnull("yields")
    )
    span_array = F.sort_array(
        F.collect_set(F.struct("start", "end", "kind", "learned", "confidence"))
    )
    annotated = add_lookup_column(
        docs, key, materialize(spans.groupBy("key").agg(span_array.alias("spans"))), out
    )
    return annotated.withColumn(
        out, F.coalesce(column(out), F.array().cast(SPANS_TYPE))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``<KIND>``. Overlapping spans are merged and use the first kind."""

    def replace_spans(max_ends: Column) -> Column:
        def build_label(pii_span: Column, i: Column) -> Column:
            return F.when(
                pii_span["start"] >= max_ends[i],
                F.format_string("<%s>", F.upper(pii_span["kind"])),
            )

        starts = F.array_append(spans["start"], F.length(text))
        gaps = F.zip_with(
            max_ends, starts, lambda start, end: span(start, F.greatest(start, end))
        )
        parts = F.zip_with(
            extract_spans(text, gaps),
            F.transform(spans, build_label),
            lambda a, b: F.concat_ws("", a, b),
        )
        return F.array_join(parts, "")

    max_ends = prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    return F.when(F.size(spans) > 0, bind_once(max_ends, replace_spans)).otherwise(text)


def find_mentions(texts: DataFrame) -> DataFrame:
    """Extract seeds and candidates from ``key, text`` rows.

    Returns ``key, start, end, kind, fragment, value, patterns``. Candidates have a null ``kind``; for
    those matching a fragment format, ``fragment`` holds the kind. Values and patterns are lowercased.
    """
    formats = [
        *((kind, None, fmt) for kind, fmt in SEED_FORMATS.items()),
        *((None, kind, fmt) for kind, fmt in FRAGMENT_FORMATS),
        (None, None, CANDIDATE_FORMAT),
    ]
    scans = [
        F.struct(
            F.lit(format_id).alias("format"),
            F.lit(kind).cast("string").alias("kind"),
            F.lit(fragment).cast("string").alias("fragment"),
            F.regexp_extract_all("text", F.lit(fmt.pattern), 0).alias("value"),
            F.split("text", fmt.pattern).alias("gaps"),
        )
        for format_id, (kind, fragment, fmt) in enumerate(formats)
    ]
    before, after = (F.slice("gaps", start, F.size("value")) for start in (1, 2))
    lengths = F.zip_with(
        before, "value", lambda gap, value: F.length(gap) + F.length(value)
    )
    matches = F.arrays_zip("value", prefix_scan(lengths, operator.add), before, after)
    exploded_matches = F.inline(matches).alias("value", "end", "before", "after")
    checks = (fmt.accepts(F.col("value"), F.col("before")) for *_, fmt in formats)
    conditions = [
        F.when(F.col("format") == format_id, check)
        for format_id, check in enumerate(checks)
    ]
    mentions = (
        texts.filter(F.col("text").rlike("[0-9@]"))
        .select("key", F.inline(F.array(*scans)))
        .filter(F.size("value") > 0)
        .select("key", "format", "kind", "fragment", exploded_matches)
        .filter(F.coalesce(*conditions))
        .select(
            "key",
            (F.col("end") - F.length("value")).alias("start"),
            *("end", "kind", "fragment", F.lower("value").alias("value")),
            _extract_context_patterns(F.col("before"), F.col("after")).alias(
                "patterns"
            ),
        )
    )
    return _drop_overlapping_spans(mentions.distinct(), F.isnotnull("kind"))


def _drop_overlapping_spans(spans: DataFrame, is_priority: Column) -> DataFrame:
    """Keep all priority spans and drop any other span that overlaps one."""
    # Sorting priority spans by start and the rest by end puts each other span after exactly the priority
    # spans that start before it ends. It overlaps one if their maximum end is greater than its start.
    sort_key = F.when(is_priority, F.col("start")).otherwise(F.col("end"))
    max_end = F.max(F.when(is_priority, F.col("end"))).over(
        Window.partitionBy("key").orderBy(sort_key, is_priority)
    )
    with_max_end = spans.withColumn("reached", F.zeroifnull(max_end))
    return with_max_end.filter(is_priority | (F.col("reached") <= F.col("start"))).drop(
        "reached"
    )


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the two preceding tokens and from one on each side; null if a token is missing."""
    left, right = (
        F.regexp_extract_all(F.lower(context), F.lit(_CONTEXT_TOKEN), 0)
        for context in (
            F.right(before, F.lit(CONTEXT_CHARS)),
            F.left(after, F.lit(CONTEXT_CHARS)),
        )
    )
    second_last, last = (F.try_element_at(left, F.lit(index)) for index in (-2, -1))
    return _build_slot_patterns(second_last, last, F.get(right, 0))


def _build_slot_patterns(
    second_last: Column, last: Column, following: Column
) -> Column:
    return F.array(
        F.concat(second_last, F.lit(" "), last, F.lit(" _")),
        F.concat(last, F.lit(" _ "), following),
    )


def _tokenize_with_context(texts: DataFrame) -> DataFrame:
    """Return ``key, start, end, value, patterns`` for every token. Spark prunes unused columns."""
    # The dotted capital I is the only letter that lowercases to two characters, which would shift offsets.
    lowered = F.lower(F.replace("text", F.lit("\u0130"), F.lit("I")))
    tokens, padded = (
        F.regexp_extract_all(lowered, F.lit(regex), 0)
        for regex in (_CONTEXT_TOKEN, _SPACED_TOKEN)
    )
    ends = prefix_scan(F.transform(padded, lambda token: F.length(token)), operator.add)
    exploded = texts.select("key", tokens.alias("tokens"), ends.alias("ends")).select(
        "*", F.posexplode_outer("tokens").alias("place", "value")
    )
    context = (F.get("tokens", F.col("place") + offset) for offset in (-2, -1, 1))
    end = F.get("ends", "place")
    start = end - F.length("value")
    return exploded.select(
        "key",
        start.alias("start"),
        end.alias("end"),
        "value",
        _build_slot_patterns(*context).alias("patterns"),
    )


def _join_lookup(words: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Inner join, broadcasting ``lookup`` to avoid a shuffle. Use a salted join if it is too large."""
    lookup_snapshot = snapshot(
        lookup, size=F.zeroifnull(F.sum(F.octet_length(join_key) + 32))
    )
    if lookup_snapshot.figures["size"] > MAX_BROADCAST_BYTES:
        return salted_join(words, lookup_snapshot.data, join_key, by="key")
    return words.filter(F.lit(lookup_snapshot.rows > 0)).join(
        F.broadcast(lookup_snapshot.data), join_key
    )


def _find_candidate_words(
    texts: DataFrame,
    patterns: DataFrame,
    edges: DataFrame,
    min_confidence: float,
    min_slot_share: float,
) -> DataFrame:
    """Return ``key, start, end, value, kind, confidence`` for unseen words in trusted pattern slots.

    A pattern must still meet ``min_confidence`` with all its unseen words counted as negatives. If
    its known instances contain no letters, the word must contain a digit.
    """
    words = _tokenize_with_context(texts)
    slots = words.withColumn("pattern", F.explode("patterns")).drop("patterns")
    trusted_slots = _join_lookup(
        slots.select("key", "value", "pattern"), patterns.select("pattern"), "pattern"
    )
    slot_counts = trusted_slots.groupBy("pattern", "value").agg(
        F.count("*").alias("n_slotted")
    )
    unseen = materialize(slot_counts.join(edges, ["pattern", "value"], "left_anti"))
    new_words = unseen.filter(F.col("value").rlike(r"[\p{L}\p{N}]"))
    lower_bound = F.col("votes") / (
        F.col("n_instances") + F.col("count") + CONFIDENCE_SMOOTHING
    )
    reliable = (
        new_words.groupBy("pattern")
        .count()
        .join(patterns, "pattern")
        .filter(lower_bound >= min_confidence)
    )
    candidates = new_words.join(reliable, "pattern").filter(
        F.col("holds_letters") | F.col("value").rlike("[0-9]")
    )
    occurrences = _join_lookup(
        words.select("key", "value"), candidates.select("value").distinct(), "value"
    )
    corpus_counts = occurrences.groupBy("value").agg(F.count("*").alias("n_anywhere"))
    slot_specific = candidates.join(corpus_counts, "value").filter(
        f"n_slotted >= n_anywhere * {float(min_slot_share)}"
    )
    join_key = F.concat_ws("\n", "pattern", "value").alias("filler")
    accepted = slot_specific.select(
        join_key, "kind", (F.col("confidence") * DAMPING).alias("confidence")
    )
    matches = _join_lookup(
        slots.select("key", "start", "end", "value", join_key), accepted, "filler"
    )
    best = matches.groupBy("key", "start", "end", "value").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("key", "start", "end", "value", "best.*")


def bootstrap_patterns(
    edges: DataFrame, seeds: DataFrame, min_confidence: float, hops: int
) -> tuple[DataFrame, DataFrame]:
    """Return trusted patterns (``pattern, kind, confidence``) and instances (``value, kind, confidence``).

    ``edges`` holds the distinct ``value, pattern`` pairs in the corpus, and ``seeds`` holds ``value, kind``.
    A pattern's confidence for a kind is the summed confidence of its instances of that kind, divided by
    its smoothed total instance count. Kinds therefore compete, and generic patterns score low for all.
    """
    if hops < 1:
        raise ValueError("Bootstrapping takes at least one hop.")
    value_salting = Salting.measure(edges, "value")
    pattern_salting = Salting.measure(edges, "pattern")
    instance_counts = edges.groupBy("pattern").agg(F.count("*").alias("n_instances"))
    seeds = seeds.dropna().withColumn("confidence", F.lit(1.0))

    def select_best_kind(candidates: DataFrame) -> DataFrame:
        best = candidates.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        return materialize(best.select("value", "best.kind", "best.confidence"))

    # Decimal sums are order-independent, so threshold comparisons are deterministic across runs.
    votes = F.sum(F.col("confidence").cast("decimal(7, 6)"))
    has_letters = F.bool_or(F.col("value").rlike(r"\p{L}")).alias("holds_letters")
    instances = select_best_kind(seeds)
    prev_total = None
    for _ in range(hops):
        labelled_edges = value_salting.join(edges, instances, "pattern")
        pattern_votes = labelled_edges.groupBy("pattern", "kind").agg(
            votes.alias("votes"), has_letters
        )
        confidence = F.col("votes").cast("double") / (
            F.col("n_instances") + CONFIDENCE_SMOOTHING
        )
        scored = pattern_votes.join(instance_counts, "pattern").withColumn(
            "confidence", confidence
        )
        patterns = snapshot(
            scored.filter(F.col("confidence") >= min_confidence), total=votes
        )
        if patterns.figures["total"] == prev_total:
            break
        trusted_edges = pattern_salting.join(edges, patterns.data, "value")
        propagated = trusted_edges.select(
            "value", "kind", F.col("confidence") * DAMPING
        )
        instances = select_best_kind(seeds.union(propagated))
        prev_total = patterns.figures["total"]
    return patterns.data, instances
