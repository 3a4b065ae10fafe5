"""Suggest synonyms among scraped keys.

Synonyms tend to have similar names, similar value shapes and overlapping values. Most importantly,
they rarely co-occur on a page. Name trigrams are weighted by inverse document frequency (IDF), so keys
such as ``Award 1``, ``Award 2``, ... do not all match on their common prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinefold.functions.names import typed_literal
from cinefold.functions.text import text_shape, normalize_title
from cinefold.functions.variants import variant_to_string_array
from cinefold.operators.records import Synonyms, explode_records
from cinefold.operators.rows import dedup_keep_first
from cinefold.operators.skew import Salting, salted_join
from cinefold.plans.rules import KEY_SYNONYMS
from cinefold.scratch import materialize, snapshot

MIN_SHARED_FEATURES = 2
# Smoothing pseudocount. Rare keys seldom co-occur anyway, which should not count as exclusivity.
_EXPECTED_COOCCURRENCES = 20
_SHAPE_BITS = 10
_STOP_WORD_PATTERN = r" (by|of|on)\b"
_SCORE_EXPR = (
    "0.35 * name_similarity + 0.1 * shape_similarity + 0.15 * shared_values"
    " + 0.4 * exclusiveness * shape_similarity"
)
# When scores are close, prefer the more frequent key as the merge target.
_RANKING_EXPR = "score + 0.05 * log10(n_pages_b)"


def suggest_key_synonyms(
    objects: DataFrame, known_synonyms: Synonyms = KEY_SYNONYMS, min_score: float = 0.33
) -> DataFrame:
    """For each key in the ``page, rec`` records, suggest its best synonym among more frequent keys.

    Any two keys, however rare, are compared if they share two features: the name, a name trigram, a
    value, or the most common value shape. Pairs that cannot reach ``min_score`` are never generated.

    Returns ``field, same_as, n_pages, score``, the four component metrics, each in [0, 1], and
    ``already_listed``, which is true if ``known_synonyms`` merges the pair and false for new suggestions.
    """
    string_values = F.transform_values(
        "rec", lambda _, value: variant_to_string_array(value)
    )
    pages = snapshot(objects.select("page", string_values.alias("rec")))
    cells = explode_records(pages.data, ["page"])
    profiles = materialize(_with_name_weights(_build_key_profiles(cells)))
    pairs = materialize(_candidate_pairs(cells, profiles, pages.rows, min_score))
    n_shared_values = F.theta_sketch_estimate(
        F.theta_intersection("values_a", "values_b")
    )
    metrics = {
        "name_similarity": _name_similarity(),
        "shape_similarity": _shape_similarity(),
        "shared_values": F.try_divide(
            n_shared_values, F.theta_sketch_estimate("values_a")
        ),
        "exclusiveness": _mutual_exclusivity(F.zeroifnull("shared"), pages.rows),
    }
    n_shared_trigrams = F.size(
        F.array_intersect(F.map_keys("triples_a"), F.map_keys("triples_b"))
    )
    n_shared_features = (
        n_shared_values
        + n_shared_trigrams
        + F.expr("int(name_a = name_b) + int(shape_a = shape_b)")
    )
    clamped_metrics = {
        name: F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))
        for name, value in metrics.items()
    }
    scored = (
        _with_profiles(pairs, profiles)
        .filter(n_shared_features >= MIN_SHARED_FEATURES)
        .join(_count_cooccurrences(pages.data, pairs), ["a", "b"], "left")
        .withColumns(clamped_metrics)
        .withColumn("score", F.expr(_SCORE_EXPR))
        .filter(F.col("score") >= min_score)
    )
    canonical_keys = {
        key: target
        for target, sources in known_synonyms.items()
        for key in (target, *sources)
    }
    canonical_a, canonical_b = (
        F.try_element_at(typed_literal(canonical_keys, "map<string,string>"), side)
        for side in "ab"
    )
    return dedup_keep_first(scored, ["a"], [F.expr(_RANKING_EXPR).desc(), "b"]).select(
        F.col("a").alias("field"),
        F.col("b").alias("same_as"),
        F.col("n_pages_a").alias("n_pages"),
        "score",
        *metrics,
        (canonical_a == canonical_b).eqNullSafe(True).alias("already_listed"),
    )


def _build_key_profiles(cells: DataFrame) -> DataFrame:
    """Compute each key's page count, theta sketch of values and histogram of hashed value shapes."""
    entries = cells.select("field", F.posexplode_outer("value").alias("index", "entry"))
    shape = F.shiftrightunsigned(F.hash(text_shape(F.col("entry"))), 32 - _SHAPE_BITS)
    return (
        entries.groupBy("field", shape.alias("shape"))
        .agg(
            F.expr("count_if(zeroifnull(index) = 0) AS n_pages"),
            F.count("entry").alias("n_entries"),
            F.theta_sketch_agg("entry").alias("values"),
        )
        .groupBy("field")
        .agg(
            F.sum("n_pages").alias("n_pages"),
            F.sum("n_entries").alias("n_entries"),
            F.theta_union_agg("values").alias("values"),
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("shape", "n_entries")))
            ).alias("shapes"),
        )
        .withColumn(
            "name", normalize_title(F.regexp_replace("field", _STOP_WORD_PATTERN, ""))
        )
        .withColumn(
            "shape",
            F.array_max(F.arrays_zip(F.map_values("shapes"), F.map_keys("shapes")))[
                "1"
            ],
        )
    )


def _with_name_weights(profiles: DataFrame) -> DataFrame:
    """Add ``triples``, a map of name trigrams to IDF weights, and their total, ``name_weight``."""
    keys = snapshot(profiles)
    trigram_array = F.array_distinct(
        F.regexp_extract_all("name", F.lit("(?=(...))"), 1)
    )
    trigrams = keys.data.select("field", F.explode(trigram_array).alias("triple"))
    idf = trigrams.groupBy("triple").agg(
        F.ln((keys.rows + 1) / F.count("*")).alias("weight")
    )
    weight_entries = F.sort_array(F.collect_list(F.struct("triple", "weight"))).alias(
        "triples"
    )
    trigram_weights = (
        salted_join(trigrams, idf, "triple", by="field")
        .groupBy("field")
        .agg(weight_entries)
    )
    return (
        keys.data.join(trigram_weights, "field", "left")
        .withColumn(
            "triples",
            F.coalesce(
                F.map_from_entries("triples"), typed_literal({}, "map<string,double>")
            ),
        )
        .withColumn("name_weight", _sum_map_values(F.col("triples")))
    )


def _find_shared_features(cells: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``field, trait, n_keys, weight, n_values`` for features shared by multiple keys."""
    profile_hashes = F.array(
        F.xxhash64(F.lit("name"), "name"), F.xxhash64(F.lit("shape"), "shape")
    )
    trigram_features = profiles.select("field", F.explode("triples")).selectExpr(
        "field", "xxhash64('triple', key) AS trait", "value AS weight", "0 AS n_values"
    )
    value_features = cells.select("field", F.explode("value")).selectExpr(
        "field", "xxhash64('value', col)", "0", "1"
    )
    profile_features = profiles.select(
        "field", F.explode(profile_hashes), F.lit(0), F.lit(0)
    )
    features = materialize(
        trigram_features.union(value_features.distinct()).union(profile_features)
    )
    feature_counts = (
        features.groupBy("trait").agg(F.count("*").alias("n_keys")).filter("n_keys > 1")
    )
    return materialize(salted_join(features, feature_counts, "trait", by="field"))


def _candidate_pairs(
    cells: DataFrame, profiles: DataFrame, n_pages: int, min_score: float
) -> DataFrame:
    """Pair each key ``a`` with more frequent keys ``b`` that share a feature and may reach ``min_score``.

    A pair's rarest shared feature gives an upper bound on its score, since no rarer feature can
    contribute. Keys with a given feature are bucketed by frequency and name weight, and each key is
    joined only to buckets whose upper bound reaches the threshold.
    """
    shared_features = _find_shared_features(cells, profiles).withColumn(
        "level", F.xxhash64("field", "n_keys")
    )
    frequency_window = Window.partitionBy("field").orderBy(F.desc("n_keys"))
    running_totals = shared_features.groupBy("level", "field", "n_keys").agg(
        *(
            F.sum(F.sum(name)).over(frequency_window).alias(f"{name}_left")
            for name in ("weight", "n_values")
        )
    )
    key_stats = profiles.select(
        "field",
        "n_pages",
        "name_weight",
        F.theta_sketch_estimate("values").alias("n_values"),
    )
    key_features = salted_join(
        shared_features.select("level", "trait"),
        running_totals.join(key_stats, "field"),
        "level",
        by="trait",
    )
    bucket_id = F.xxhash64(
        "trait", F.floor(F.log2("n_pages")), F.floor(4 * F.log2("name_weight"))
    )
    key_features = materialize(key_features.withColumn("shelf", bucket_id))

    buckets = key_features.groupBy("trait", "shelf").agg(
        F.max("n_pages").alias("n_pages_b"), F.min("name_weight").alias("lightest")
    )
    upper_bounds = {
        "name_similarity": F.expr(
            "least(1, zeroifnull(try_divide(weight_left, least(name_weight, lightest))))"
        ),
        "shape_similarity": F.lit(1.0),
        "shared_values": F.expr(
            "least(1, zeroifnull(try_divide(n_values_left, n_values)))"
        ),
        "exclusiveness": _mutual_exclusivity(F.lit(0), n_pages),
    }
    key_bucket_pairs = salted_join(
        key_features.withColumnRenamed("n_pages", "n_pages_a"),
        buckets.withColumnRenamed("shelf", "visited"),
        "trait",
        by="field",
    )
    candidate_buckets = key_bucket_pairs.withColumns(upper_bounds).filter(
        f"n_pages_a <= n_pages_b AND {_SCORE_EXPR} >= {min_score!r} - 1e-9"
    )
    probes = materialize(
        candidate_buckets.selectExpr("visited AS shelf", "field AS a", "n_pages_a")
    )
    pairs = salted_join(
        probes,
        key_features.selectExpr("shelf", "field AS b", "n_pages AS n_pages_b"),
        "shelf",
        by="a",
    )
    return (
        pairs.filter("n_pages_a < n_pages_b OR (n_pages_a = n_pages_b AND a > b)")
        .select("a", "b")
        .distinct()
    )


def _with_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    for side, other_side, salting in zip(
        "ab", "ba", Salting.measure_each(pairs, "a", "b")
    ):
        names = [
            side if name == "field" else f"{name}_{side}" for name in profiles.columns
        ]
        pairs = salting.join(pairs, profiles.toDF(*names), by=other_side)
    return pairs


def _count_cooccurrences(pages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the pages ``shared`` by each candidate pair, processing each distinct key set only once."""
    key_sets = materialize(
        pages.groupBy(F.sort_array(F.map_keys("rec")).alias("keys")).count()
    )
    candidates_by_key = pairs.groupBy("a").agg(F.collect_list("b").alias("partners"))
    return (
        salted_join(
            key_sets.withColumn("a", F.explode("keys")),
            candidates_by_key,
            "a",
            by="keys",
        )
        .select(
            "a", F.explode(F.array_intersect("partners", "keys")).alias("b"), "count"
        )
        .groupBy("a", "b")
        .agg(F.sum("count").alias("shared"))
    )


def _sum_map_values(map_col: Column) -> Column:
    """Sum the non-null values of a map."""
    return F.aggregate(
        F.map_values(map_col), F.lit(0.0), lambda acc, x: acc + F.zeroifnull(x)
    )


def _mutual_exclusivity(n_cooccurrences: Column, n_pages: int) -> Column:
    """Return 1 minus the smoothed ratio of observed co-occurrences to those expected by chance."""
    expected = F.expr("n_pages_a * double(n_pages_b)") / max(n_pages, 1)
    return 1 - (n_cooccurrences + _EXPECTED_COOCCURRENCES) / (
        expected + _EXPECTED_COOCCURRENCES
    )


def _name_similarity() -> Column:
    """Return the weighted overlap coefficient: shared trigram weight over the smaller name weight."""
    shared_trigrams = F.map_filter(
        "triples_a", lambda trigram, _: F.map_contains_key("triples_b", trigram)
    )
    return F.try_divide(
        _sum_map_values(shared_trigrams), F.least("name_weight_a", "name_weight_b")
    )


def _shape_similarity() -> Column:
    """Return the Bhattacharyya coefficient of the two shape histograms."""
    terms = F.map_zip_with(
        "shapes_a", "shapes_b", lambda _, a, b: F.sqrt(a) * F.sqrt(b)
    )
    return F.try_divide(
        _sum_map_values(terms), F.sqrt("n_entries_a") * F.sqrt("n_entries_b")
    )
