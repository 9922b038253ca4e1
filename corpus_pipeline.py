"""Build training batches from raw documents: toxicity filtering, document and passage deduplication, mixing, packing.

Run it as ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``. Every stage but the last preserves its
input columns, and each result is materialized before the next stage reads it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm import recipe
from ledgerhouse.llm.curriculum import expand_to_training_order
from ledgerhouse.llm.frames import ROW_COLUMN, text_or_empty, unwrap_rows, wrap_rows
from ledgerhouse.llm.packing import pack_batches
from ledgerhouse.llm.passages import remove_repeated_passages
from ledgerhouse.llm.simhash import drop_near_duplicates
from ledgerhouse.llm.tokens import Vocabulary
from ledgerhouse.llm.toxicity import score_toxicity
from ledgerhouse.llm.words import WORD_PATTERN, word_count
from ledgerhouse.session import build_session
from ledgerhouse.sources.scratch import IntermediateResults, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    model = recipe.train_toxicity_model(
        docs, recipe.read_table(spark, sf_dir, "labels")
    )
    return unwrap_rows(
        score_toxicity(wrap_rows(docs, text=F.col("text")), model).filter(
            "predicted = 0"
        )
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents within a SimHash Hamming distance of 2, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 400 bytes or over 50 words, and drop documents that lose all their words."""
    texts_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias(ROW_COLUMN)
    )
    deduped_df = remove_repeated_passages(texts_df, min_words=recipe.PASSAGE_WORDS)
    is_unchanged = F.size("removed") == 0
    text = F.col("kept_text")
    row = F.col(ROW_COLUMN)
    n_chars = F.when(is_unchanged, row["n_chars"]).otherwise(F.length(text))
    updated_row = row.withField("text", text).withField("n_chars", n_chars)
    return unwrap_rows(
        deduped_df.filter(is_unchanged | text.rlike(WORD_PATTERN)).select(
            updated_row.alias(ROW_COLUMN)
        )
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero to three times according to the curriculum."""
    sized_df = materialize(
        wrap_rows(docs, source=F.col("source"), size=word_count(text_or_empty("text")))
    )
    return unwrap_rows(
        expand_to_training_order(
            recipe.plan_data_mixture(sized_df).select(ROW_COLUMN, "positions")
        )
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into length-bucketed batches that follow the training order."""
    return pack_batches(docs, Vocabulary.read(), seed=None)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each intermediate result is released once the next is written."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with IntermediateResults(spark) as intermediates:
        for _, stage in upstream_stages:
            docs = intermediates.write("documents", stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into training batches.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the batches")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).sort("batch_id", "slot").write.parquet(
        arguments.output
    )
