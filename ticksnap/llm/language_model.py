"""Scoring text with a hashed maximum-entropy language model.

The model predicts each word from the words before it. Its features are the last word, the last two, and the
second last on its own (a skip), hashed into a fixed number of weight rows. The softmax has two
steps, first over classes of words and then over the words of the class. Words that share neighbours
share a class, so the classes are easy to foresee. Rare words are one more class, in which each has its
smoothed share. Every model size is fixed, whatever the corpus.

Training passes over all training text. Each task takes gradient steps from the current weights and hands out how
far each weight row moved; the moves are added up by row on the executors and averaged, and the next
round goes on from there with other documents. Scoring works on batches of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ticksnap.llm.batches import SPACED_LOWER, split_words, sum_by_text, text_batches
from ticksnap.session import new_run_dir, ship_library, work_root
from ticksnap.sources.tables import read_table

#: Words that the softmax tells apart, in classes of equal size.
CLASSES = 32
CLASS_SIZE = 64
#: Words whose presence nearby describes a word when classes are made.
NEIGHBOURS = 64
#: Weight rows of the features for classes, and of those for words of a class.
CLASS_ROWS = 1 << 13
WORD_ROWS = 1 << 13
#: Passes, each over its own share of the training documents.
ROUNDS = 2
#: Words with at least this share of the training tokens are broadcast with their counts: no more than its inverse.
KNOWN_SHARE = 1 / (1 << 20)
#: Tokens of one gradient step, and those after which a task hands out its moves and starts afresh.
STEP_TOKENS = 8192
PART_TOKENS = 3_000_000
RATE = 0.7
#: No weight grows beyond this, so that no sum of them overflows.
MOST = 20.0

#: Stands for the end of a text. No word holds white space.
END = "\n"
_WIDTH = CLASSES + 1
_OTHERS = 1024
_START = CLASSES * CLASS_SIZE + _OTHERS


@dataclass
class Tokens:
    """Tokens of some texts, an end after each: places in the list of known words, or -1."""

    known: np.ndarray
    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def tokenize(texts: pa.Array, known: pa.Array) -> Tokens:
    words = split_words(texts, SPACED_LOWER)
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([END], words.vocabulary.type)])
    codes = np.insert(words.codes, words.starts[1:], len(vocabulary) - 1)
    places = pc.fill_null(pc.index_in(vocabulary, value_set=known), -1).to_numpy(zero_copy_only=False)
    return Tokens(places[codes], words.starts + np.arange(len(words.starts)), codes, vocabulary)


@dataclass
class Model:
    """What the tasks need: counts of the known words, most frequent first, and the weights."""

    known: pa.Array
    counts: np.ndarray
    tokens: int
    distinct: int
    #: Class and place in it of each of the first known words.
    classes: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    slots: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((CLASS_ROWS + WORD_ROWS, CLASS_SIZE), np.float32))

    def __post_init__(self):
        n = min(len(self.counts), CLASSES * CLASS_SIZE)
        self.rare_tokens, self.rare_distinct = self.tokens - int(self.counts[:n].sum()), self.distinct - n
        if not len(self.classes):
            self.classes, self.slots = np.arange(n) // CLASS_SIZE, np.arange(n) % CLASS_SIZE
        sizes = np.full((CLASSES, CLASS_SIZE), 1e-30)
        sizes[self.classes, self.slots] = self.counts[:n]
        whole = np.append(sizes.sum(axis=1), self.rare_tokens) + 0.5
        self.class_bias = np.log(whole / whole.sum()).astype(np.float32)
        self.word_bias = np.log(sizes / sizes.sum(axis=1, keepdims=True)).astype(np.float32)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the smoothed shares of words with these counts among all tokens."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

    def rare(self, counts: np.ndarray) -> np.ndarray:
        """The same among the rare words only."""
        return np.log10((counts + 0.5) / (self.rare_tokens + 0.5 * (self.rare_distinct + 1)))

    def features(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's class, its place there, and its four weight rows (the last one for the word)."""
        outputs, known = len(self.classes), tokens.known
        frequent = (known >= 0) & (known < outputs)
        classes, slots = np.full(len(known), CLASSES), np.zeros(len(known), np.int64)
        classes[frequent], slots[frequent] = self.classes[known[frequent]], self.slots[known[frequent]]
        own = np.where(frequent, known, CLASSES * CLASS_SIZE + known % _OTHERS)
        place = np.arange(len(known)) - np.repeat(tokens.starts[:-1], np.diff(tokens.starts))
        last, second = (np.where(place >= k, np.roll(own, k), _START).astype(np.uint64) for k in (1, 2))
        pair = last * np.uint64(_START + 1)
        rows = [_hashed(x, k, CLASS_ROWS) for k, x in enumerate((last, second, pair + second))]
        rows.append(CLASS_ROWS + _hashed(pair + classes.astype(np.uint64), 3, WORD_ROWS))
        return classes, slots, np.stack(rows)


def _hashed(values: np.ndarray, kind: int, size: int) -> np.ndarray:
    mixed = (values * np.uint64(8) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(65 - size.bit_length())).astype(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    np.exp(logits, out=logits)
    logits /= (logits @ np.ones(logits.shape[1], logits.dtype))[:, None]
    return logits


def class_shares(model: Model, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The probabilities of all classes for each token, the rare words' last."""
    logits = weights[rows[0], :_WIDTH] + model.class_bias
    for own in rows[1:3]:
        logits += weights[own, :_WIDTH]
    return _softmax(logits)


def word_shares(model: Model, weights: np.ndarray, classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The probabilities of all words of each token's class, which is not that of rare words."""
    return _softmax(weights[rows[3]] + model.word_bias[classes])


def token_scores(model: Model, classes: np.ndarray, slots: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """log10 of each token's probability; of a rare word, that of being rare."""
    out = np.empty(len(classes))
    for a in range(0, len(out), STEP_TOKENS):
        own, places, near = classes[a : a + STEP_TOKENS], slots[a : a + STEP_TOKENS], rows[:, a : a + STEP_TOKENS]
        found = class_shares(model, model.weights, near)[np.arange(len(own)), own].astype(float)
        common = np.flatnonzero(own < CLASSES)
        found[common] *= word_shares(model, model.weights, own[common], near[:, common])[np.arange(len(common)), places[common]]
        out[a : a + STEP_TOKENS] = np.log10(np.maximum(found, 1e-30))
    return out


class Trainer:
    """Gradient steps from the model's weights on, each weight slowed by the gradients that it has seen."""

    def __init__(self, model: Model):
        self.model, self.weights = model, model.weights.copy()
        self.squares = np.full_like(self.weights, 1.0)
        self.touched = np.zeros(len(self.weights), np.int64)
        self.tokens = 0

    def step(self, classes: np.ndarray, slots: np.ndarray, rows: np.ndarray) -> None:
        outer = class_shares(self.model, self.weights, rows)
        each = np.arange(len(classes))
        outer[each, classes] -= 1
        common = np.flatnonzero(classes < CLASSES)
        inner = word_shares(self.model, self.weights, classes[common], rows[:, common])
        inner[np.arange(len(common)), slots[common]] -= 1
        self._move(rows[:3].ravel(), np.tile(each, 3), outer)
        self._move(rows[3, common], np.arange(len(common)), inner)
        self.tokens += len(classes)

    def _move(self, rows: np.ndarray, tokens: np.ndarray, slopes: np.ndarray) -> None:
        if not len(rows):
            return
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        ordered = rows[order]
        first = np.flatnonzero(np.diff(ordered, prepend=-1))
        found, counts = ordered[first], np.diff(first, append=len(ordered))
        total, width = np.add.reduceat(slopes[tokens[order]], first, axis=0), slopes.shape[1]
        self.squares[found, :width] += total * total
        moved = self.weights[found, :width] - RATE * total / np.sqrt(self.squares[found, :width])
        self.weights[found, :width] = np.clip(moved, -MOST, MOST)
        self.touched[found] += counts

    def moves(self) -> pa.RecordBatch:
        rows = np.flatnonzero(self.touched)
        return packed_rows(rows, self.touched[rows], (self.weights - self.model.weights)[rows].astype(np.float16))


def packed_rows(rows: np.ndarray, weights: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Matrix rows as a table: their numbers, weights and bytes."""
    offsets = (np.arange(len(rows) + 1) * values.shape[1] * values.itemsize).astype(np.int32)
    data = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
    return pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int64)), pa.array(weights.astype(np.int64)), data], ["row", "weight", "data"])


_ROWS = "row bigint, weight bigint, data binary"


def summed_rows(parts: DataFrame, size: int, width: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The weighted sums of all packed rows, added up on the executors, and the sums of the weights.

    The result, ``size`` rows of ``width`` numbers, is all that reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weights = np.zeros((size, width)), np.zeros(size, np.int64)
        for batch in batches:
            rows, weight = batch.column("row").to_numpy(), batch.column("weight").to_numpy()
            values = np.frombuffer(b"".join(batch.column("data").to_pylist()), kind).reshape(len(rows), width)
            np.add.at(total, rows, values * weight[:, None].astype(np.float64))
            np.add.at(weights, rows, weight)
        used = np.flatnonzero(weights)
        yield packed_rows(used, weights[used], total[used])

    total, weights = np.zeros((size, width)), np.zeros(size, np.int64)
    table = parts.repartition("row").mapInArrow(add, _ROWS).toArrow()
    rows = table.column("row").to_numpy()
    total[rows] = np.frombuffer(b"".join(table.column("data").to_pylist()), np.float64).reshape(len(rows), width)
    weights[rows] = table.column("weight").to_numpy()
    return total, weights


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` of all texts, their ends included."""

    def count(batches):
        for _, texts in text_batches(batches):
            words = split_words(texts, SPACED_LOWER)
            n = np.append(np.bincount(words.codes, minlength=len(words.vocabulary)), len(texts))
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([words.vocabulary.cast(pa.string()), pa.array([END])]), pa.array(n)], ["word", "n"])

    return docs.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def neighbour_counts(docs: DataFrame, known: pa.Array) -> np.ndarray:
    """How often each frequent word has each of the most frequent ones at most two places away."""
    size = CLASSES * CLASS_SIZE

    def count(batches):
        total = np.zeros(size * NEIGHBOURS, np.int64)
        for _, texts in text_batches(batches):
            tokens = tokenize(texts, known)
            owner = np.repeat(np.arange(len(texts)), np.diff(tokens.starts))
            for k in (1, 2):
                a, b = tokens.known[:-k], tokens.known[k:]
                inside = (owner[:-k] == owner[k:]) & (a >= 0) & (b >= 0)
                for word, near in ((a, b), (b, a)):
                    near_by = inside & (near < NEIGHBOURS)
                    total += np.bincount(word[near_by] * NEIGHBOURS + near[near_by], minlength=len(total))
        table = total.reshape(size, NEIGHBOURS)
        rows = np.flatnonzero(table.any(axis=1))
        yield packed_rows(rows, np.ones(len(rows)), table[rows].astype(np.float32))

    return summed_rows(docs.mapInArrow(count, _ROWS), size, NEIGHBOURS, np.float32)[0]


def word_classes(neighbours: np.ndarray) -> np.ndarray:
    """Words in the order of their classes: halves, and halves of those, along the direction of most difference."""
    shares = np.sqrt(neighbours / np.maximum(neighbours.sum(axis=1, keepdims=True), 1))

    def halved(words: np.ndarray) -> list[np.ndarray]:
        if len(words) <= CLASS_SIZE:
            return [words]
        centred = shares[words] - shares[words].mean(axis=0)
        main = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        ordered = words[np.argsort(centred @ main, kind="stable")]
        middle = CLASS_SIZE * ((len(words) + CLASS_SIZE) // (2 * CLASS_SIZE))
        return halved(ordered[:middle]) + halved(ordered[middle:])

    return np.concatenate(halved(np.arange(len(neighbours))))


def train(docs: DataFrame, counts: DataFrame) -> Model:
    """A model of all texts of ``docs`` (an id and a text), whose words ``counts`` counts."""
    context = docs.sparkSession.sparkContext
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    tokens, distinct = total["tokens"] or 0, total["distinct"]
    frequent = counts.where(F.col("n") >= tokens * KNOWN_SHARE).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    known, n = frequent.column("word").combine_chunks().cast(pa.large_string()), frequent.column("n").to_numpy()
    if not tokens:
        return Model(known, n, tokens, distinct)
    outputs = min(len(n), CLASSES * CLASS_SIZE)
    order = word_classes(neighbour_counts(docs, known[:outputs])[:outputs])
    place = np.empty(outputs, np.int64)
    place[order] = np.arange(outputs)
    model = Model(known, n, tokens, distinct, place // CLASS_SIZE, place % CLASS_SIZE)
    share = F.pmod(F.xxhash64(*docs.columns[:1]), F.lit(ROUNDS))
    for number in range(ROUNDS):
        shared = context.broadcast(model)

        def learn(batches):
            trainer = Trainer(shared.value)
            for _, texts in text_batches(batches):
                features = shared.value.features(tokenize(texts, shared.value.known))
                for a in range(0, len(features[0]), STEP_TOKENS):
                    trainer.step(*(x[..., a : a + STEP_TOKENS] for x in features))
                if trainer.tokens > PART_TOKENS:
                    yield trainer.moves()
                    trainer = Trainer(shared.value)
            if trainer.tokens:
                yield trainer.moves()

        moved, touched = summed_rows(docs.where(share == number).mapInArrow(learn, _ROWS), len(model.weights), CLASS_SIZE, np.float16)
        model.weights = (model.weights + moved / np.maximum(touched, 1)[:, None]).astype(np.float32)
    return model


def score_texts(docs: DataFrame, *, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of those that are not ``held_out``.

    Columns: ``id_col``, ``held_out``, ``n_tokens`` (words between ASCII white space, A-Z lowered, and one end), ``n_known``
    (those in training text), ``train_tokens`` (of the whole training text), ``base_score`` (log10 of the text's
    probability if each token had its smoothed share of the training tokens) and ``score`` (by the model).

    ``held_out`` may use all columns; null counts as false. Null texts are empty and have an end only. Repeated rows
    stay. Without training text both scores are those of a language whose only token is unseen.
    """
    spark = docs.sparkSession
    work_root(spark)
    ship_library(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training, folder = rows.where("NOT held_out").select("id", "text"), new_run_dir(spark, "scores")
    word_counts(training).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    model = train(training, counts)
    shared = spark.sparkContext.broadcast(model)

    def score(batches):
        number, part = 0, TaskContext.get().partitionId() << 40
        for ids, texts in text_batches(batches):
            model = shared.value
            tokens = tokenize(texts, model.known)
            known, starts = tokens.known >= 0, tokens.starts
            places = tokens.known[known]
            own = token_scores(model, *model.features(tokens))
            rare = places >= len(model.classes)
            base = np.zeros(len(known))
            base[known] = model.base(model.counts[places])
            own[np.flatnonzero(known)[rare]] += model.rare(model.counts[places[rare]])
            owner = np.repeat(np.arange(len(texts)), np.diff(starts))[~known]
            pairs, n = np.unique(owner * len(tokens.vocabulary) + tokens.codes[~known], return_counts=True)
            words = tokens.vocabulary.take(pa.array(pairs % len(tokens.vocabulary))).cast(pa.string())
            bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(tokens.vocabulary)).astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays([words, pa.array(n)], ["word", "n"]))
            sums = [np.diff(starts), sum_by_text(known, starts), sum_by_text(base, starts), sum_by_text(own, starts)]
            keys = part + number + np.arange(len(texts))
            number += len(texts)
            yield pa.RecordBatch.from_arrays([pa.array(keys), ids, *map(pa.array, sums), others], names)

    names = ["key", "row", "n_tokens", "n_known", "base", "own", "others"]
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"key bigint, row struct<id: {id_type}, held_out: boolean>, n_tokens bigint, n_known bigint, base double, own double, others array<struct<word: string, n: bigint>>"
    rows.select(F.struct("id", "held_out").alias("row"), "text").mapInArrow(score, schema).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")

    # Words that are not broadcast meet their counts in a join.
    others = scored.select("key", F.explode("others").alias("other")).select("key", "other.*")
    n, seen = F.col("times"), F.coalesce("n", F.lit(0))
    counted = others.withColumnRenamed("n", "times").join(counts, "word", "left").groupBy("key").agg(
        F.sum(n).alias("other_tokens"),
        F.sum(F.when(seen > 0, n).otherwise(0)).alias("other_known"),
        F.sum(n * F.log10(seen + 0.5)).alias("other_shares"),
    )
    joined = scored.drop("others").join(counted, "key", "left").fillna(0, ["other_tokens", "other_known", "other_shares"])
    whole, rare = (float(np.log10(a + 0.5 * (b + 1))) for a, b in ((model.tokens, model.distinct), (model.rare_tokens, model.rare_distinct)))
    return joined.select(
        F.col("row.id").alias(id_col),
        "row.held_out",
        "n_tokens",
        (F.col("n_known") + F.col("other_known")).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("other_shares") - whole * F.col("other_tokens")).alias("base_score"),
        (F.col("own") + F.col("other_shares") - rare * F.col("other_tokens")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; the checksum of its id holds one document in five out."""
    return score_texts(read_table(spark, data_dir, "documents"), held_out=F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
