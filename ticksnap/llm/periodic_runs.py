"""Periodic runs of words: stretches in which a short phrase is repeated over and over.

Two places of a text belong to one class at level ``l`` if the same ``l`` words follow both. Neighbours in
a suffix array are united in the order of their common prefixes, longest first, as in Kruskal's spanning
tree: union-find joins the classes, and each class keeps its places in order. When a union makes two places
neighbours for the first time, and their distance is small against the words they share, they seed a run
whose period is that distance. No smaller period is possible, for its places would have stood between them.

Only words that take part in a repeated phrase enter the suffix array, which leaves out nearly all prose.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ticksnap.llm.batches import SPACED, Words, split_words, text_batches
from ticksnap.session import ship_library

#: A run has this many words at least,
MIN_WORDS = 6
#: and as many periods.
MIN_PERIODS = 4

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _classes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers in the order of the pairs, equal for equal pairs only."""
    return np.unique((first.astype(np.int64) << 32) | second.astype(np.int64), return_inverse=True)[1]


def repeated_places(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending places whose next ``width`` words occur again in their text, and a class for each such phrase."""
    codes, owner, n = words.codes, words.texts_of_words(), len(words.codes) - width + 1
    if n < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = (codes.astype(np.uint64) + np.uint64(1)) * _MIX
    hashes ^= hashes >> np.uint64(29)
    phrase = owner[:n].astype(np.uint64)
    for k in range(width):
        phrase = phrase * _MIX + hashes[k : k + n]
    _, which, counts = np.unique(phrase, return_inverse=True, return_counts=True)
    places = np.flatnonzero((counts[which] > 1) & (owner[:n] == owner[width - 1 :]))
    found = _classes(owner[places], codes[places])  # exact: the hash only left out what cannot repeat
    for k in range(1, width):
        found = _classes(found, codes[places + k])
    again = np.bincount(found, minlength=1)[found] > 1
    return places[again], found[again]


def suffix_neighbours(places: np.ndarray, phrases: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``places`` as a suffix array, and the words that each one shares with the next.

    Prefix doubling: ranks over 1, 2, 4, ... steps follow from the ranks of both halves. All other places
    count as different from each other, so no common prefix leaves a text.
    """
    size = len(places)
    slots = np.full(int(places[-1]) + 2, -1, np.int64)
    slots[places] = np.arange(size)

    def rank_at(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
        slot = slots[np.minimum(at, len(slots) - 1)]
        return np.where(slot >= 0, ranks[slot], size + at)

    levels = [np.unique(phrases, return_inverse=True)[1]]
    while levels[-1].max() + 1 < size:
        levels.append(_classes(levels[-1], rank_at(levels[-1], places + (1 << (len(levels) - 1)))))
    order = places[np.argsort(levels[-1])]
    left, right, steps = order[:-1], order[1:], np.zeros(size - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        steps += np.where(rank_at(levels[k], left + steps) == rank_at(levels[k], right + steps), 1 << k, 0)
    return order, np.where(steps > 0, steps + width - 1, 0)


def seeds(order: np.ndarray, shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(place, next place, words shared)`` of places that become neighbours in a class.

    Classes are united by falling ``shared``, down to ``least``; the smaller one is put into the larger one.
    """
    top, members = list(range(len(order))), [[p] for p in order.tolist()]

    def find(x: int) -> int:
        while top[x] != x:
            top[x] = top[top[x]]
            x = top[x]
        return x

    wanted = np.flatnonzero(shared >= least)
    for i in wanted[np.argsort(-shared[wanted], kind="stable")].tolist():
        a, b, common = find(i), find(i + 1), int(shared[i])
        if len(members[a]) < len(members[b]):
            a, b = b, a
        large, small = members[a], members[b]
        top[b], members[b] = a, []
        for place in small:
            insort(large, place)
        new = set(small)
        for place in small:
            at = bisect_left(large, place)
            if at and large[at - 1] not in new:
                yield large[at - 1], place, common
            if at + 1 < len(large) and large[at + 1] not in new:
                yield place, large[at + 1], common


def find_runs(words: Words, min_words: int, min_periods: int) -> np.ndarray:
    """``(text, start, length, period)`` of all runs of some texts, in that order."""
    width = min(max(min_words, min_periods * period) - period for period in range(1, min_words + 1))
    places, phrases = repeated_places(words, width)
    if not len(places):
        return np.empty((0, 4), np.int64)
    order, shared = suffix_neighbours(places, phrases, width)
    found = [(a, b - a + n, b - a) for a, b, n in seeds(order, shared, width) if b - a + n >= max(min_words, min_periods * (b - a))]
    start, length, period = np.array(found, np.int64).reshape(-1, 3).T
    text = np.searchsorted(words.starts, start, "right") - 1
    before = np.maximum(start - 1, 0)
    whole = (start == words.starts[text]) | (words.codes[before] != words.codes[before + period])
    rows = np.stack([text, start - words.starts[text], length, period], axis=1)[whole]
    return rows[np.lexsort(rows.T[::-1])]


def periodic_runs(
    docs: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    min_periods: int = MIN_PERIODS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """All periodic runs of each document, and its text with each run cut down to one period.

    Columns: ``id_col``, ``runs`` (``start`` and ``length`` in words, and the smallest ``period``; by start, then period) and
    ``collapsed`` (the words left, joined by single spaces). Words are what stands between ASCII white space.
    A run is as long as its period holds, has ``min_words`` words and ``min_periods`` periods at least; runs may
    overlap. A text without words, a null one included, has no runs and an empty ``collapsed``. Repeated rows stay;
    other columns are not read.
    """
    ship_library(docs.sparkSession)
    fields = ["start", "length", "period"]

    def search(batches):
        for ids, texts in text_batches(batches):
            words = split_words(texts, SPACED)
            runs = find_runs(words, min_words, min_periods)
            bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
            found = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T], fields)
            change = np.zeros(len(words.codes) + 1, np.int64)
            first = words.starts[runs[:, 0]] + runs[:, 1]
            np.add.at(change, first + runs[:, 3], 1)
            np.add.at(change, first + runs[:, 2], -1)
            kept = np.cumsum(change[:-1]) == 0
            offsets = np.concatenate([[0], np.cumsum(kept)])[words.starts].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), words.vocabulary.take(pa.array(words.codes[kept])).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(bounds), found), pc.binary_join(lists, " ")], ["id", "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(search, schema).withColumnRenamed("id", id_col)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the one with the most periods, and digests of all runs and of
    the collapsed text.

    Of runs with equally many periods the first counts, then the one with the smaller period.
    """
    strength = "struct(r.length / r.period AS periods, -r.start AS start, -r.period AS period, r.length AS length)"
    found = periodic_runs(docs).withColumn("best", F.expr(f"array_max(transform(runs, r -> {strength}))"))
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("(1000 * best.length) div -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
