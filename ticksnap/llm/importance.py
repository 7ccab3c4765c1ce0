"""Quality selection by importance resampling.

Two bag-of-n-grams models share one set of hashed buckets: one of the target text (documents labelled
good), one of all text. A document's importance weight is the ratio of its probabilities under the two.
Adding Gumbel noise to the logarithms of the weights and keeping the k highest draws k documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksnap.llm.batches import SPACED_LOWER, split_words, text_batches
from ticksnap.operators.keys import assign_serial
from ticksnap.session import ship_library, work_root
from ticksnap.sources.tables import read_table

#: Hashed features. Both models have one number for each, whatever the corpus.
BUCKETS = 1 << 16
#: Counts added to every bucket's share of the target model, in proportion to the raw model.
PRIOR = 20.0
#: Labelled documents that the target model is fitted on, the first ones by a hash of their id.
FIT_DOCUMENTS = 50_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of the texts, and each one's text."""
    import xxhash

    words = split_words(texts, SPACED_LOWER)
    if not len(words.codes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    names = words.vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))[words.codes]
    owner = words.texts_of_words()
    pairs = (hashes[:-1] * _MIX) ^ hashes[1:]
    inside = owner[1:] == owner[:-1]
    mixed = np.concatenate([hashes, pairs[inside] * _MIX]) >> np.uint64(64 - BUCKETS.bit_length() + 1)
    return mixed.astype(np.int64), np.concatenate([owner, owner[1:][inside]])


def bucket_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often each bucket occurs in all documents: one number per bucket reaches the driver."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for _, texts in text_batches(batches):
            total += np.bincount(hashed_features(texts)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(F.lit(0), F.col(text_col).cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    keep: float,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw the share ``keep`` of ``docs`` that reads most like ``target`` (a table with the same columns).

    Columns: ``id_col``, ``log_ratio`` (the logarithm of the importance weight: a sum over the document's words and
    word pairs), ``rank`` (1 for the highest noisy weight) and ``kept``. The noise depends on the id and ``seed`` only, so a repeated run
    draws the same documents; ties are broken by id. Documents without a word, null ones included, have
    ratio zero; an empty target gives every document ratio zero; other columns are not read.
    """
    ship_library(docs.sparkSession)
    work_root(docs.sparkSession)
    raw, good = bucket_counts(docs, text_col), bucket_counts(target, text_col)
    base = (raw + 1) / (raw + 1).sum()
    mass = PRIOR * BUCKETS if good.sum() else 1.0
    ratios = docs.sparkSession.sparkContext.broadcast(np.log((good + mass * base) / (good.sum() + mass) / base))

    def weigh(batches):
        for ids, texts in text_batches(batches):
            buckets, owner = hashed_features(texts)
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.bincount(owner, ratios.value[buckets], len(texts)).astype(float))], ["id", "log_ratio"])

    id_type = docs.schema[id_col].dataType.simpleString()
    weighed = docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(weigh, f"id {id_type}, log_ratio double")
    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = F.col("log_ratio") - F.log(-F.log(uniform))
    scored = weighed.withColumn("weight", -noisy).checkpoint()  # ranking reads it more than once
    ranked = assign_serial(scored, ["weight", "id"], "rank")
    size = ranked.count()
    return ranked.select(F.col("id").alias(id_col), "log_ratio", "rank", (F.col("rank") <= round(keep * size)).alias("kept"))


def document_importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the whole ``documents`` table towards its documents labelled good and not toxic.

    The target model is fitted on up to ``FIT_DOCUMENTS`` of these; the raw model counts all documents. The share to
    keep is the share of good documents among all labelled ones.
    """
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    work_root(spark)
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    share = labels.agg(F.avg(F.when(F.col("quality") == 1, 1.0).otherwise(0.0))).first()[0]
    chosen = labels.where(good).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS).checkpoint()
    return importance_sample(docs, docs.join(F.broadcast(chosen), "doc_id", "left_semi"), 1.0 if share is None else share)
