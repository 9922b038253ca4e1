"""Production corpus configuration and helpers, shared by the jobs and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.curriculum import (
    plan_curriculum,
    build_sharpening_schedule,
    compute_source_sizes,
)
from ledgerhouse.llm.linear import CumulativeLinkModel
from ledgerhouse.llm.toxicity import fit_toxicity
from ledgerhouse.llm.urls import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Hostname keywords that indicate advertising, adult, gambling, pharmacy and spam sites. Matching hosts seed distrust.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
GRADES = 3

# A repeated span of this many words counts as a passage, regardless of its length in bytes.
PASSAGE_WORDS = 51

# Weights are assigned round-robin to sources sorted in code point order.
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split, which no model trains on. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def build_training_ratings(labels_df: DataFrame) -> DataFrame:
    """Map each label in the training split to a ``grade``: 0 for low quality, otherwise 1 if toxic and 2 if not."""
    high_quality_grade = F.when(F.col("toxic") == 1, 1).otherwise(2)
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, high_quality_grade
    )
    return labels_df.filter(~is_held_out()).select("doc_id", grade.alias("grade"))


def train_toxicity_model(
    docs_df: DataFrame, labels_df: DataFrame
) -> CumulativeLinkModel:
    """Train the toxicity classifier, excluding held-out labels."""
    return fit_toxicity(docs_df, labels_df.filter(~is_held_out()))


def plan_data_mixture(df: DataFrame) -> DataFrame:
    """Plan the curriculum for materialized rows with ``source`` and ``size`` columns.

    The source mixture starts close to uniform and sharpens over the schedule.
    """
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("place") % len(SOURCE_WEIGHTS)]
    return plan_curriculum(
        df,
        build_sharpening_schedule(
            compute_source_sizes(df).withColumn("weight", weight)
        ),
    )
