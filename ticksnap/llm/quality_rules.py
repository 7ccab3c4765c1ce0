"""Quality rules for documents: length, repetition, and how well a public tokenizer fits the text.

Clean prose of one language is cut by a given vocabulary into tokens of very steady length; markup
residue, spam and the wrong language are not. Three measures state the fit: characters per token,
the share of byte-fallback tokens, and the entropy of the document's tokens in short stretches. The accepted band of each
is set per language from the quartiles over all documents, so it needs no tuning for a new corpus.
Copies and near copies count once there: a text with many of them must not set the band for all others.
"""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ticksnap.llm.batches import SPACED, Words, raw_bytes, split_words, sum_by_text, text_batches
from ticksnap.llm.vocab import UnitCache, gathered
from ticksnap.session import ship_library, work_root
from ticksnap.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Bands reach this many interquartile ranges beyond the quartiles.
BAND_WIDTH = 3.0
#: Tokens of the stretches whose entropy is averaged (up to twice as many): over a whole document
#: entropy stops growing once the usual words are used up, and long documents would seem poor.
STRETCH_TOKENS = 100
#: Byte tokens that any document may hold beyond its band: a single flag takes eight.
SPARE_BYTES = 8

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_MODELS: dict[int, tuple[UnitCache, np.ndarray]] = {}


def _model(proto: bytes) -> tuple[UnitCache, np.ndarray]:
    """A cached word encoder, and which ids stand for single bytes."""
    import sentencepiece

    key = zlib.crc32(proto)
    if key not in _MODELS:
        _MODELS.clear()
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        encode = lambda words: [np.array(x, np.uint32).tobytes() for x in model.encode(words, num_threads=1)]
        _MODELS[key] = UnitCache(encode), np.array([model.is_byte(i) for i in range(model.vocab_size())])
    return _MODELS[key]


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.asarray(pa.array(keys).dictionary_encode().indices).astype(np.int64)


def repeated_words(words: Words) -> np.ndarray:
    """Words of each text in 3-word windows that the text holds at least twice, first ones included."""
    codes, texts = words.codes.astype(np.int64), words.texts_of_words()
    if len(codes) < 3:
        return np.zeros(len(words.starts) - 1, np.int64)
    windows = codes[:-2]
    for part in (codes[1:-1], codes[2:], texts[:-2]):
        windows = _ranks(windows * (int(part.max()) + 1) + part)
    whole = texts[:-2] == texts[2:]
    again = whole & (np.bincount(windows, whole, int(windows.max()) + 1)[windows] > 1)
    covered = np.zeros(len(codes), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return sum_by_text(covered, words.starts)


def least_windows(words: Words) -> np.ndarray:
    """The smallest hash of each text's 3-word windows: the same for copies, and for most near copies."""
    least = np.zeros(len(words.starts) - 1, np.uint64)
    if len(words.codes) < 3:
        return least.view(np.int64)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))[words.codes]
    windows, texts = np.full(len(hashes), np.iinfo(np.uint64).max), words.texts_of_words()
    mixed = hashes[:-2]
    for part in (hashes[1:-1], hashes[2:]):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + part
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    windows[:-2] = np.where(texts[:-2] == texts[2:], mixed ^ (mixed >> np.uint64(32)), windows[:-2])
    filled = words.counts > 0
    least[filled] = np.minimum.reduceat(windows, words.starts[:-1][filled])
    return least.view(np.int64)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    lists = pc.split_pattern(texts, pattern="\n")
    starts = np.asarray(lists.offsets, dtype=np.int64)
    coded = lists.flatten().dictionary_encode()
    filled = np.asarray(pc.binary_length(pc.ascii_trim_whitespace(coded.dictionary))) > 0
    codes = np.asarray(coded.indices).astype(np.int64)
    text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    text_of, codes = text_of[filled[codes]], codes[filled[codes]]
    distinct = np.asarray(pc.unique(pa.array(text_of * (len(filled) + 1) + codes))) // (len(filled) + 1)
    return np.bincount(text_of, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def token_fit(words: Words, proto: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of each text's words, the share of byte tokens, and the mean token entropy of its stretches over their maximum."""
    cache, is_byte = _model(proto)
    ids, lengths = gathered(cache(words.vocabulary.to_numpy(zero_copy_only=False).tolist()), words.codes)
    starts = np.concatenate([[0], np.cumsum(lengths)])[words.starts]
    counts = np.diff(starts)
    n = np.maximum(counts, 1)
    texts = np.repeat(np.arange(len(counts)), counts)
    parts = np.maximum(counts // STRETCH_TOKENS, 1)
    first = np.concatenate([[0], np.cumsum(parts)])
    stretches = first[texts] + (np.arange(len(texts)) - starts[texts]) * parts[texts] // counts[texts]
    sizes = np.bincount(stretches, minlength=first[-1])
    pairs = pc.value_counts(pa.array(stretches * len(is_byte) + ids))
    owner = np.asarray(pairs.field(0)) // len(is_byte)
    share = np.asarray(pairs.field(1)) / sizes[owner]
    each = np.bincount(owner, -share * np.log2(share), first[-1]) / np.log2(np.maximum(sizes, 2))
    entropy = sum_by_text(each * sizes, first) / n
    return counts, sum_by_text(is_byte[ids], starts) / n, entropy


def text_measures(docs: DataFrame, model_proto: bytes, *, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """The counts and tokenizer measures that the rules judge, one row per document."""
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model_proto)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "least_window"]

    def measure(batches):
        for keys, texts in text_batches(batches):
            data, offsets = raw_bytes(texts)
            octets = np.frombuffer(data, np.uint8)
            words = split_words(texts, SPACED)
            chars = np.asarray(pc.utf8_length(texts)) - sum_by_text(_SPACES[octets], offsets)
            tokens, byte_share, entropy = token_fit(words, shared.value)
            counts = [words.counts, chars, sum_by_text(_SYMBOLS[octets], offsets), repeated_lines(texts), repeated_words(words), tokens, least_windows(words)]
            columns = [*keys.flatten(), *(pa.array(x, pa.int64()) for x in counts), pa.array(byte_share), pa.array(entropy)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang", *names, "byte_share", "entropy"])

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, lang string, {', '.join(f'{n} bigint' for n in names)}, byte_share double, entropy double"
    keys = F.struct(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"))
    measured = docs.select(keys, F.col(text_col).cast("string")).mapInArrow(measure, schema)
    return measured.withColumn("token_chars", F.try_divide("word_chars", "n_tokens"))


def _band(measure: str, floor: float, least: float = 0.0) -> Column:
    """Lower quartile, upper quartile and their distance, at least ``floor`` times the upper one and ``least``."""
    low, high = (F.percentile_approx(measure, q, 1000) for q in (0.25, 0.75))
    distance = F.greatest(high - low, floor * high, F.lit(least))
    return F.struct(low.alias("low"), high.alias("high"), distance.alias("range")).alias(f"{measure}_band")


def quality_rules(
    docs: DataFrame, model_proto: bytes, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Judge every document.

    Columns: ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (too few words, or too many inside repeated 3-word windows), ``kept``, then the three
    tokenizer measures. Bands widen for documents shorter than the language's median, whose measures
    vary more; a few characters outside the vocabulary never reject a document. A null text counts as empty and fails; documents without a language share one band;
    repeated rows are judged alike; other columns of ``docs`` are not read.
    """
    work_root(docs.sparkSession)
    measured = text_measures(docs, model_proto, id_col=id_col, text_col=text_col, lang_col=lang_col).checkpoint()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    alike = measured.where("NOT base_failed").groupBy("lang", "least_window")
    bands = (
        alike.agg(*[F.min(m).alias(m) for m in ("token_chars", "entropy", "byte_share", "n_tokens")])
        .groupBy(F.col("lang").alias("band_lang"))
        .agg(
            _band("token_chars", 0.025),
            _band("entropy", 0.05),
            _band("byte_share", 1.0, 0.03),
            F.percentile_approx("n_tokens", 0.5, 1000).alias("usual_tokens"),
        )
    )
    width = BAND_WIDTH * F.greatest(F.lit(1.0), F.sqrt(F.try_divide("usual_tokens", "n_tokens")))
    above = lambda m, spare=0: F.col(m) - spare > F.col(f"{m}_band.high") + width * F.col(f"{m}_band.range")
    below = lambda m: F.col(m) < F.col(f"{m}_band.low") - width * F.col(f"{m}_band.range")
    unfit = above("token_chars") | below("token_chars") | below("entropy") | above("byte_share", F.try_divide(F.lit(SPARE_BYTES), "n_tokens"))
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        F.col("id").alias(id_col),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(unfit, F.lit(False))).alias("kept"),
        "token_chars", "byte_share", "entropy",
    )


def document_quality(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Judge the whole ``documents`` table with the 32k-piece vocabulary with byte fallback."""
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    return quality_rules(read_table(spark, data_dir, "documents"), model.read_bytes())
