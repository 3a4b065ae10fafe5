"""Reports that run each operator with its default settings on a directory of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.chat import format_chats, parse_turns, extract_loss_texts
from cinefold.llm.decontamination import find_benchmark_overlap
from cinefold.llm.jaccard_join import JaccardJoin
from cinefold.llm.language_id import fit_language_identifier, identify_language
from cinefold.llm.language_model import fit_language_model, score_texts
from cinefold.llm.main_text import extract_main_text
from cinefold.llm.mixing import cyclic_weights, plan_mix
from cinefold.llm.personal_data import SEED_FORMATS, find_personal_data
from cinefold.llm.prefix_trie import build_prefix_trie
from cinefold.llm.quality_classifier import fit_quality_classifier, score_quality
from cinefold.llm.quality_rules import apply_quality_rules, fit_quality_rules
from cinefold.llm.resampling import fit_importance, rank_documents
from cinefold.llm.simhash import simhash_groups
from cinefold.llm.tables import in_fold, read_table
from cinefold.llm.text_statistics import text_statistics
from cinefold.scratch import materialize

SOURCE_WEIGHTS = (1, 2, 3)
MIN_GOOD_SCORE = 0.3
COUNTED_KINDS = ("email", "ip", "card", "phone")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).selectExpr(
        "id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def _compute_text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return materialize(
        docs.select("doc_id", text_statistics(F.col("text")).alias("stats"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the base checks and learned rules, and which rule matched."""
    stats = _compute_text_statistics(spark, data_dir)
    rules = fit_quality_rules(
        stats.join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    stat_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = apply_quality_rules(stats, rules)
    return verdicts.select(
        "doc_id",
        *(f"stats.{name}" for name in stat_fields),
        "base_failed",
        "kept",
        "rule",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 1, 5)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return score_texts(docs, model).selectExpr(
        *("doc_id", "held_out", "lm.n_tokens", "lm.n_known"),
        f"{model.scorer.train_tokens}L AS train_tokens",
        *("lm.unigram_score AS base_score", "lm.score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", 1, 3)
    )
    predictions = identify_language(
        docs, fit_language_identifier(docs.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "language.lang AS lang_pred", "language.score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, training on 80% of the labels."""
    stats = _compute_text_statistics(spark, data_dir).withColumn(
        "held_out", in_fold("doc_id", 0, 5)
    )
    training = stats.filter("NOT held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    scored = score_quality(stats, fit_quality_classifier(training))
    return scored.select("doc_id", "held_out", "score", predicted)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of seed matches for ``COUNTED_KINDS``."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(groups: list[Column]) -> Column:
        parts = F.transform(
            F.concat(*groups),
            lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
        )
        return F.array_join(parts, ",")

    seed_spans = [
        filter_by_kind(F.filter("spans", lambda span: ~span["learned"]), kind)
        for kind in COUNTED_KINDS
    ]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(spans).cast("long").alias(f"n_{kind}")
            for kind, spans in zip(COUNTED_KINDS, seed_spans)
        ),
        F.sha2(serialize_spans(seed_spans), 256).alias("base_sha256"),
        serialize_spans(
            [filter_by_kind(F.col("spans"), kind) for kind in SEED_FORMATS]
        ).alias("spans"),
        F.size(F.filter("spans", lambda span: span["learned"]))
        .cast("long")
        .alias("n_learned"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        *("id AS page_id", "url", "text", "bigint(length(text)) AS n_chars"),
        *("n_repeated_words", "n_furniture_words"),
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Format a chat log, then parse the output and hash its turns and loss-span text."""
    parsed = format_chats(events).select(
        "conv_id",
        parse_turns(F.col("text")).alias("turns"),
        F.array_join(extract_loss_texts(F.col("text"), F.col("loss_spans")), "").alias(
            "trained"
        ),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate group."""
    groups = JaccardJoin.prepare(read_table(spark, data_dir, "documents")).groups()
    return groups.selectExpr("id AS doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, benchmark).selectExpr(
        *("doc_id", "overlap.n_words", "overlap.n_hit"),
        "bigint(size(overlap.items)) AS n_items",
        "sha2(array_join(overlap.items, ','), 256) AS items_sha256",
        "overlap.n_hit > 0 AS contaminated",
        "array_join(transform(overlap.spans, hit -> concat(hit.start, ':', hit.end)), ',') AS spans",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's importance weight against the benchmark, and rank the sampled 10%."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    ranked = rank_documents(docs, fit_importance(docs, target))
    return ranked.selectExpr("id AS doc_id", "n_features", "weight", "score", "rank")


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each node of the conversation prefix trie, with a digest of the conversations ending there."""
    trie = build_prefix_trie(turns, conversations)
    non_terminal = trie.nodes.filter("n_ends = 0").withColumn(
        "ends_sha256", F.sha2(F.lit(""), 256)
    )
    terminal = trie.nodes.filter("n_ends > 0").join(trie.end_digests(), "node_id")
    return non_terminal.unionByName(terminal).select(
        *("conv_id", "depth", "parent_conv_id", "n_convs"),
        *("n_children", "n_leaves", "saved_tokens", "ends_sha256"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "id AS doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )
