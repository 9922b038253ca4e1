"""Text tokenization with a supplied byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that the published byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Longer runs of whitespace or non-whitespace would exhaust the tokenizer's resources, so they are encoded in chunks.
MAX_RUN = 16_384
_LONG_RUN = re.compile(rf"(?<!\S)\S{{{MAX_RUN},}}|(?<!\s)\s{{{MAX_RUN},}}")


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from byte strings to token IDs. The ID after the highest rank is the end-of-text token."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Load a ``.tiktoken`` file, by default from ``TOKENIZER_DIR``. The file is only needed on the driver."""
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        lines = map(bytes.split, vocab_path.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_of_text(self) -> int:
        """The token ID appended to every document."""
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> np.dtype:
        """The storage dtype for token IDs: little-endian uint16 if they fit, otherwise uint32."""
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def sequences(self, spark: SparkSession, text: Column, max_length: int) -> Column:
        """Tokenize non-null text, append end-of-text and split into binary sequences of at most ``max_length`` IDs."""
        ranks = spark.sparkContext.broadcast(self.ranks)
        pattern = self.pattern
        id_type = self.id_type
        eot_bytes = np.array([self.end_of_text], id_type).tobytes()
        max_bytes = max_length * id_type.itemsize

        @F.arrow_udf("array<binary>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = tiktoken.Encoding(
                "given", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={}
            )

            def tokenize(content: str) -> list[bytes]:
                chunks = map(encoding.encode_ordinary, _split_long_runs(content))
                encoded = (
                    b"".join(
                        np.fromiter(chunk, id_type, len(chunk)).tobytes()
                        for chunk in chunks
                    )
                    + eot_bytes
                )
                return [
                    encoded[start : start + max_bytes]
                    for start in range(0, len(encoded), max_bytes)
                ]

            for texts in batches:
                yield pa.array(
                    [tokenize(text.as_py().decode(errors="replace")) for text in texts],
                    pa.list_(pa.binary()),
                )

        return encode(text.cast("binary"))


def _split_long_runs(text: str) -> list[str]:
    runs = _LONG_RUN.finditer(text) if len(text) > MAX_RUN else ()
    split_offsets = [
        offset
        for run in runs
        for offset in range(run.start() + MAX_RUN, run.end(), MAX_RUN)
    ]
    return [
        text[start:stop]
        for start, stop in pairwise([0, *split_offsets, len(text)])
        if start < stop
    ]
