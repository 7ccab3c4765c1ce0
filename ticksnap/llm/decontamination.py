"""Benchmark decontamination by a prefix-filtered join, in DataFrame functions only.

Every benchmark item is cut into windows of consecutive words. A document holds a window only if it
holds all its words, so it is enough to look for the one that is rarest in the corpus: that word is
the window's prefix, and only documents with a prefix word are looked at further. The prefix's place
in the window then fixes where the window would have to stand, which must lie inside the document,
and the words there are compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ticksnap.session import work_root
from ticksnap.sources.tables import read_table

WINDOW_WORDS = 10
#: Words broadcast at once. A longer list is looked up in blocks of this size.
BLOCK_WORDS = 100_000

#: What stands between words: ASCII characters other than digits and letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Words in their original case; the first and last entries may be empty."""
    return F.split(text, _SEPARATORS)


def _looked_up(words: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``words`` whose lower-case ``word`` is in ``wanted``, without moving ``words``."""
    blocks = -(-wanted.count() // BLOCK_WORDS) or 1
    block = F.pmod(F.xxhash64("prefix"), F.lit(blocks))
    parts = [words.join(F.broadcast(wanted.where(block == i)), F.lower("word") == F.col("prefix")) for i in range(blocks)]
    return reduce(DataFrame.union, parts)


def benchmark_windows(items: DataFrame, size: int, *, id_col: str, text_col: str) -> DataFrame:
    """``item_id``, ``window`` (its words in lower case) of each place in each item."""
    text = F.translate(F.col(text_col).cast("string"), _UPPER, _LOWER)
    words = items.select(F.col(id_col).cast("string").alias("item_id"), F.array_remove(_words(text), "").alias("words"))
    starts = F.expr(f"transform(sequence(1, greatest(size(words) - {size - 1}, 1)), i -> slice(words, i, {size}))")
    return words.where("size(words) > 0").select("item_id", F.explode(starts).alias("window")).distinct()


def contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Which words of each document stand inside a window of a benchmark item.

    Columns: ``id_col``, ``n_words``, ``n_hit`` (words inside any found window), ``n_items``, ``items_sha256``
    (of the items' ids, sorted as text, comma-joined) and ``contaminated``. An item shorter than
    ``window_words`` is one window; items without a word match nothing. A null text has no words; rows
    that repeat an id are judged by their own text; other columns are not read.
    """
    work_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), _words(text).alias("words"))
    lead = F.when(F.col("words")[0] == "", 1).otherwise(0)
    n_words = F.size("words") - lead - F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)

    windows = benchmark_windows(items, window_words, id_col=item_id_col, text_col=item_text_col)
    places = windows.select("item_id", "window", F.posexplode("window").alias("offset", "word"))
    places = places.withColumn("prefix", F.lower("word")).checkpoint()
    spread = _looked_up(texts.select(F.explode("words").alias("word")), places.select("prefix").distinct())
    rarity = spread.groupBy("prefix").agg(F.count("*").alias("uses"))
    rarest = F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "prefix", "offset")).alias("rarest")
    prefixed = places.join(rarity, "prefix", "left").groupBy("item_id", "window").agg(rarest)
    prefixed = prefixed.select("item_id", "window", "rarest.prefix", "rarest.offset", "rarest.uses").where("uses > 0")
    prefixed = prefixed.drop("uses").checkpoint()

    # The words around a prefix word go along with it, so that no document is read or moved again.
    spans = texts.select("id", "digest", "words", F.posexplode("words").alias("at", "word"))
    found = _looked_up(spans, prefixed.select("prefix").distinct())
    first = F.greatest(F.col("at") - (window_words - 1), F.lit(0))
    near = F.slice("words", first + 1, F.lit(2 * window_words - 1))
    found = found.select("id", "digest", "prefix", "at", first.alias("first"), near.alias("near"))
    start = F.col("at") - F.col("offset")
    there = F.slice("near", start - F.col("first") + 1, F.size("window"))
    same = F.translate(F.concat_ws(" ", there), _UPPER, _LOWER) == F.concat_ws(" ", "window")
    matches = found.join(prefixed, "prefix").where(start >= F.col("first")).where(same)
    matches = matches.select("id", "digest", "item_id", start.alias("start"), F.size("window").alias("size")).checkpoint()

    hit = F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)).alias("at")
    hits = matches.select("id", "digest", hit).distinct().groupBy("id", "digest").agg(F.count("*").alias("n_hit"))
    names = matches.groupBy("id", "digest").agg(F.array_sort(F.collect_set("item_id")).alias("names"))
    by_text = hits.join(names.withColumnsRenamed({"id": "of", "digest": "own"}), F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("own")))
    by_text = by_text.select("of", "own", "n_hit", "names")
    judged = texts.select("id", "digest", n_words.cast("long").alias("n_words"))
    judged = judged.join(by_text, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("own")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return judged.select(
        F.col("id").alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.size("names"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "names"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table against the whole ``benchmark`` table."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
