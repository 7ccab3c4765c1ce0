"""Token counts of documents by a map-side lookup in two tiers, without shuffling a word.

The first tier is a table of frequent pre-tokens and their token counts, broadcast to all workers.
It comes from the tokenizer's own vocabulary (the words frequent enough to have earned a token),
so its size is bounded by the vocabulary's, whatever the corpus. The second tier is a bounded cache
in each Python worker for everything else.
"""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksnap.llm.batches import text_batches
from ticksnap.llm.vocab import CachedEncoder
from ticksnap.session import ship_library
from ticksnap.sources.tables import read_table

_ENCODERS: dict[int, CachedEncoder] = {}  # of this worker, by checksum of the tokenizer's file


def frequent_lengths(tokenizer_json: str) -> dict[str, int]:
    """Token counts of the vocabulary's words as they stand in text: bare, before a comma or a stop."""
    encoder = CachedEncoder(tokenizer_json)
    words = [t[1:] for t in encoder.tokenizer.get_vocab() if t[0] == "Ġ" and t[1:].isascii() and t[1:].isalpha()]
    units = [f" {word}{mark}" for word in words for mark in ("", ",", ".")]
    return {unit: len(ids) // 4 for unit, ids in zip(units, encoder.encode_units(units), strict=True)}


def token_counts(
    docs: DataFrame, tokenizer_json: str, *, id_col: str = "doc_id", text_col: str = "text", limit: int = 512
) -> DataFrame:
    """Bytes and tokens of each document.

    Columns: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` (what the tokenizer gives for the whole
    text, without added tokens) and ``over_limit`` (more than ``limit`` tokens). A null text counts as
    empty; repeated rows stay; other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast((tokenizer_json, frequent_lengths(tokenizer_json)))
    key = zlib.crc32(tokenizer_json.encode())
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches):
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = CachedEncoder(*shared.value)
        encoder = _ENCODERS[key]
        for ids, texts in text_batches(batches, 8 << 20):  # repeated words are looked up once a batch
            n_tokens = pa.array(encoder.count(texts), pa.int64())
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, n_bytes, n_tokens, pc.greater(n_tokens, limit)], [id_col, "n_bytes", "n_tokens", "over_limit"]
            )

    schema = f"`{id_col}` {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the whole ``documents`` table with the byte-level BPE vocabulary of 50k entries."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return token_counts(read_table(spark, data_dir, "documents"), (folder / "byte_bpe_50k.json").read_text())
