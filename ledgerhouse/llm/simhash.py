"""Near-duplicate detection with SimHash: texts that share most shingles have fingerprints differing in few bits."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.frames import (
    named,
    row_hash,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from ledgerhouse.llm.hamming import find_hamming_components
from ledgerhouse.operators.joins import lookup
from ledgerhouse.operators.latest import first_per_key
from ledgerhouse.operators.tasks import register_pickle_by_value
from ledgerhouse.sources.scratch import materialize

register_pickle_by_value(__name__)

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of non-null text as a bigint.

    ASCII letters are lowercased, and each window of ``shingle_words`` words is joined with spaces and hashed with
    XXH64. A bit is set if it is set in more than half of the hashes, including duplicates. Shorter texts form a
    single shingle, and texts with no words have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = (_fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return compute_fingerprints(text.cast("binary"))


def cluster_by_simhash(
    docs_df: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning each document's ID, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The component ID is the minimum
    document ID in the connected component, and is null only if all of its IDs are null. Null and blank texts have
    fingerprint 0 and are clustered like any other. Sharing an ID does not connect two rows.
    """
    hashed_df = docs_df.select(
        named(doc_id).alias("id"),
        simhash(text_or_empty(text), shingle_words).alias("fingerprint"),
    )
    clustered_df = _with_component_min_id(hashed_df, max_distance)
    return clustered_df.select(
        F.col("id").alias(doc_id), "fingerprint", F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster: the one with the smallest ID, with nulls last.

    Ties are broken by row hash, and identical rows are deduplicated.
    """
    sort_key = F.struct(
        named(doc_id).isNull().alias("last"),
        named(doc_id).alias("id"),
        row_hash(docs_df, 0).alias("hash"),
    )
    hashed_df = docs_df.select(
        sort_key.alias("id"),
        simhash(text_or_empty(text), shingle_words).alias("fingerprint"),
    )
    canonical_df = _with_component_min_id(hashed_df, max_distance).filter("id = least")
    keys_df = materialize(
        canonical_df.select(F.xxhash64("id.id").alias("id"), "id.hash").distinct()
    )
    wrapped_df = wrap_rows(
        docs_df, id=F.xxhash64(named(doc_id)), hash=row_hash(docs_df, 0)
    )
    return unwrap_rows(
        first_per_key(wrapped_df, keys_df.columns, ["hash"]).join(
            keys_df, keys_df.columns, "left_semi"
        )
    )


def _with_component_min_id(hashed_df: DataFrame, max_distance: int) -> DataFrame:
    """Add the minimum ID of each row's connected component as ``least``.

    Fingerprints are deduplicated first, so exact duplicates add no search cost.
    """
    hashed_df = materialize(hashed_df)
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    components_df = find_hamming_components(
        distinct_df.select("fingerprint"), max_distance
    )
    members_df = distinct_df.join(components_df, "fingerprint", "left")
    members_df = members_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    min_ids_df = members_df.groupBy("component").agg(F.min("id").alias("least"))
    return lookup(
        hashed_df,
        lookup(members_df, min_ids_df, "component").select("fingerprint", "least"),
        "fingerprint",
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
