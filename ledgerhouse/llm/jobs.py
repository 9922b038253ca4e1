"""Jobs that run each operator with its production settings over a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm import recipe
from ledgerhouse.llm.frames import text_or_empty
from ledgerhouse.llm.grading import fit_grader, grade_documents
from ledgerhouse.llm.nn_descent import find_near_duplicate_vectors
from ledgerhouse.llm.packing import pack_batches
from ledgerhouse.llm.passages import remove_repeated_passages
from ledgerhouse.llm.quality_rules import (
    apply_quality_rules,
    fit_likelihood_ratio,
    mark_trusted,
)
from ledgerhouse.llm.recipe import read_table
from ledgerhouse.llm.reputation import (
    filter_urls,
    propagate_reputation,
    find_seed_hosts,
    apply_seed_overrides,
)
from ledgerhouse.llm.sharding import interleave_into_shards
from ledgerhouse.llm.simhash import cluster_by_simhash
from ledgerhouse.llm.tokens import Vocabulary
from ledgerhouse.llm.toxicity import score_toxicity
from ledgerhouse.llm.urls import infer_republication_links, extract_host_links
from ledgerhouse.llm.words import word_count
from ledgerhouse.sources.scratch import materialize


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95 and report the audited recall."""
    result = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return result.rows.withColumn("audited_recall", F.lit(result.recall))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages")
    seeds = find_seed_hosts(pages, recipe.URL_RULES, recipe.BLOCKED_HOST_WORDS)
    reputation = apply_seed_overrides(
        propagate_reputation(
            extract_host_links(pages).union(infer_republication_links(pages)), seeds
        ),
        seeds,
    )
    return filter_urls(
        pages.select("page_id", "url"), recipe.URL_RULES, reputation
    ).drop("url")


def length_bucket_batches(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into shuffled batches, using twelve length buckets to minimise padding."""
    return pack_batches(_texts(spark, data_dir), Vocabulary.read(vocabulary_file))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules for minimum length, repetition and similarity to documents labelled as high quality."""
    docs = _texts(spark, data_dir)
    trusted = (
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .filter(~recipe.is_held_out())
    )
    return apply_quality_rules(
        docs, fit_likelihood_ratio(mark_trusted(docs, trusted))
    ).drop("text")


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 40 shards with equal row counts, stratified by source."""
    content = text_or_empty("text").cast("binary")
    size = (F.length(content).cast("bigint") + recipe.RECORD_OVERHEAD_BYTES).alias(
        "size"
    )
    docs = read_table(spark, data_dir, "documents")
    records = materialize(
        docs.select("doc_id", size, F.crc32(content).alias("text_crc32"), "source")
    )
    sharded = interleave_into_shards(records, recipe.SHARDS)
    sharded = sharded.withColumns(
        {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes and summarize the removed and remaining content per document.

    Duplicate passages of over 50 words are often under 400 bytes, so they are reported separately as ``repeated_words``.
    """
    return remove_repeated_passages(
        _texts(spark, data_dir), report_words=recipe.PASSAGE_WORDS
    ).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes"),
        _total_span_bytes("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed",
        _total_span_bytes("repeated_words").alias("n_repeated_word_bytes"),
        "repeated_words",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources according to their weights and sort documents by their first position in the training order."""
    docs = read_table(spark, data_dir, "documents")
    mixture = recipe.plan_data_mixture(
        materialize(
            docs.select(
                "doc_id", word_count(text_or_empty("text")).alias("size"), "source"
            )
        )
    )
    columns = "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    return materialize(mixture.select(*columns)).sort(
        F.get("positions", 0).asc_nulls_last(), "doc_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of the 25% holdout set."""
    docs = _texts(spark, data_dir)
    scored = score_toxicity(
        docs, recipe.train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints of three-word shingles are within Hamming distance 2."""
    clusters = cluster_by_simhash(_texts(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document as 0 (junk), 1 (well-formed but toxic) or 2 (good), and flag non-junk documents as kept."""
    docs = _texts(spark, data_dir)
    model = fit_grader(
        docs,
        recipe.build_training_ratings(read_table(spark, data_dir, "labels")),
        recipe.GRADES,
    )
    return (
        grade_documents(docs, model)
        .drop("text")
        .withColumn("held_out", recipe.is_held_out())
    )


def _total_span_bytes(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
