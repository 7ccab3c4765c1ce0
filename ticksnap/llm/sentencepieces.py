"""SentencePiece encoding and decoding, with very long documents encoded in parallel chunks.

The result of a BPE model's merges is the only sequence of pieces in which every two neighbours stay
apart when their joined text is merged alone. That makes encoding a best path over all places where
pieces fit: a step between neighbours that stay apart weighs nothing, any other minus infinity.

A long document is cut into chunks that executors read independently. For each piece that may reach
over a chunk's first border (an entry state), a chunk finds the pieces that may reach over its last
one: a transfer matrix in max-plus algebra. Their product is associative, so
neighbours are combined in rounds. The way back settles the state at every border, and each chunk then
traces its own pieces from there.

No piece continues from a word into the space after it, so a space is a border with one state: what
lies between two such borders is encoded once per distinct word and remembered.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksnap.llm.batches import split_pieces, text_batches
from ticksnap.llm.vocab import UnitCache, gathered
from ticksnap.session import ship_library, work_root
from ticksnap.sources.tables import read_table

#: Characters of a document that one row of a task encodes.
CHUNK_CHARS = 1 << 15

_SPACE = "▁"
_WORD_START = re.compile(f"(?<=[^{_SPACE}])(?={_SPACE})")

#: A piece at a border: how far before it the piece starts, and how far after it the piece ends.
State = tuple[int, int]
START: State = (0, 0)


class PieceModel:
    """A SentencePiece BPE model that encodes words, chunks and ids."""

    def __init__(self, proto: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(proto)
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or spec.normalizer_spec.name != "identity":
            raise ValueError("only BPE models without text normalisation are supported")
        spec.normalizer_spec.add_dummy_prefix = False  # texts come with their leading space
        self.model = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.pieces = {p.piece for p in spec.pieces if p.type == p.NORMAL}
        if any(_WORD_START.search(p) for p in self.pieces):
            raise ValueError("a piece reaches over the start of a word")
        self.longest = max(map(len, self.pieces))
        self.apart: dict[tuple[str, str], bool] = {}
        self.words = UnitCache(lambda words: [np.array(x, np.uint32).tobytes() for x in self.model.encode(words, num_threads=1)])
        texts = [bytes([int(p.piece[3:-1], 16)]) if p.type == p.BYTE else p.piece.replace(_SPACE, " ").encode() for p in spec.pieces]
        self.texts = pa.array([b"" if p.type in (p.CONTROL, p.UNKNOWN) else t for p, t in zip(spec.pieces, texts, strict=True)], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of whole texts in one array, and where each text starts in it (with the end)."""
        odd = np.asarray(pc.or_(pc.match_substring_regex(texts, f"^$|^ |  |{_SPACE}"), pc.equal(texts, "")))
        pieces, starts = split_pieces(texts)
        coded = pieces.dictionary_encode()
        codes = np.asarray(coded.indices).astype(np.int64)
        names = [_SPACE + x for x in coded.dictionary.to_numpy(zero_copy_only=False)]
        if odd.any():
            parts, counts = [], np.diff(starts)
            for i in range(len(texts)):
                if odd[i]:
                    own = self.split(plain(texts[i].as_py()))
                    parts.append(np.arange(len(names), len(names) + len(own)))
                    names += own
                    counts[i] = len(own)
                else:
                    parts.append(codes[starts[i] : starts[i + 1]])
            codes, starts = np.concatenate(parts), np.concatenate([[0], np.cumsum(counts)])
        ids, lengths = gathered(self.words(names), codes)
        return ids, np.concatenate([[0], np.cumsum(lengths)])[starts]

    @staticmethod
    def split(text: str) -> list[str]:
        return _WORD_START.split(text) if text else []

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The text of each run of ids, without the space that encoding puts first."""
        found = self.texts.take(pa.array(ids))
        offsets = np.frombuffer(found.buffers()[1], np.int64)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        texts = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(offsets[starts]), found.buffers()[2] or pa.py_buffer(b""))
        return pc.utf8_slice_codeunits(texts, 1)

    def _next(self, text: str, at: int, last: str | None) -> Iterable[int]:
        """Ends of the pieces that may stand at ``at`` after the piece ``last``."""
        for end in range(at + 1, min(at + self.longest, len(text)) + 1):
            piece = text[at:end]
            if end > at + 1 and piece not in self.pieces:
                continue
            if last is None or self._apart(last, piece):
                yield end

    def _apart(self, a: str, b: str) -> bool:
        known = self.apart.get((a, b))
        if known is None:
            if len(self.apart) > 500_000:
                self.apart.clear()
            joined, one, two = self.model.encode([a + b, a, b], num_threads=1)
            known = self.apart[a, b] = joined == one + two
        return known

    def _paths(self, text: str, start: int, stop: int, entries: list[State]) -> dict[int, dict[int, tuple[int, int]]]:
        """From ``entries`` at ``start``: for each end and start of a last piece, the entries that reach it (as
        bits) and the start of the piece before."""
        reached: dict[int, dict[int, tuple[int, int]]] = defaultdict(dict)
        for i, (before, after) in enumerate(entries):
            reached[start + after][start - before] = (1 << i, -1)
        for at in range(start, stop):
            for begin, (bits, _) in reached.get(at, {}).items():
                for end in self._next(text, at, text[begin:at] if begin < at else None):
                    reached[end][at] = (reached[end].get(at, (0, 0))[0] | bits, begin)
        return reached

    def _borders(self, text: str, start: int, stop: int) -> tuple[int, int]:
        """The first and last start of a word inside a chunk, or its end twice."""
        found = [m.start() for m in _WORD_START.finditer(text, max(start, 1), stop) if start < m.start() < stop]
        return (found[0], found[-1]) if found else (stop, stop)

    def entries(self, text: str, at: int) -> list[State]:
        """All pieces that may reach over or up to a border."""
        if at == 0:
            return [START]
        spans = ((s, e) for s in range(max(0, at - self.longest), at) for e in range(at, min(len(text), s + self.longest) + 1))
        return [(at - s, e - at) for s, e in spans if e - s == 1 or text[s:e] in self.pieces]

    def transfer(self, text: str, start: int, stop: int) -> list[tuple[State, State]]:
        """Which states at ``stop`` can follow which states at ``start``."""
        entries = self.entries(text, start)
        first, last = self._borders(text, start, stop)
        reached = self._paths(text, start, first, entries)
        if first < stop:
            bits = 0
            for own, _ in reached[first].values():
                bits |= own
            ways = self._paths(text, last, stop, [START])
            reached = {end: {begin: (bits, 0) for begin in ways[end]} for end in ways}
        return [
            (entry, (stop - begin, end - stop))
            for end, begins in reached.items() if end >= stop
            for begin, (bits, _) in begins.items() if begin < stop
            for i, entry in enumerate(entries) if bits >> i & 1
        ]

    def trace(self, text: str, start: int, stop: int, entry: State, leave: State) -> np.ndarray:
        """The ids of the pieces that start inside a chunk, between settled states."""

        def between(a: int, b: int, entry: State, begin: int, end: int) -> list[str]:
            reached, found = self._paths(text, a, b, [entry]), []
            while begin >= a and (begin, end) != (a - entry[0], a + entry[1]):
                found.append(text[begin:end])
                begin, end = reached[end][begin][1], begin
            return found[::-1]

        first, last = self._borders(text, start, stop)
        if first == stop:
            parts = between(start, stop, entry, stop - leave[0], stop + leave[1])
        else:
            reached = self._paths(text, start, first, [entry])
            parts = between(start, first, entry, next(iter(reached[first])), first)
            parts += self.split(text[first:last]) + between(last, stop, START, stop - leave[0], stop + leave[1])
        return np.frombuffer(b"".join(self.words(parts)), np.uint32)


Matrix = list[tuple[State, State]]


def combined(left: Matrix, right: Matrix) -> Matrix:
    """The transfer matrix of two neighbouring stretches: an associative product."""
    onwards = defaultdict(list)
    for middle, end in right:
        onwards[middle].append(end)
    return sorted({(start, end) for start, middle in left for end in onwards[middle]})


def middle_state(left: Matrix, right: Matrix, entry: State, leave: State) -> State:
    """A state between two stretches that leads from ``entry`` to ``leave``."""
    reached = {b for a, b in left if a == entry}
    return next(a for a, b in right if b == leave and a in reached)


def plain(text: str) -> str:
    """The text as the model reads it: spaces visible, one put first."""
    return _SPACE + text.replace(" ", _SPACE) if text else ""


_MODELS: dict[int, PieceModel] = {}


def _model(proto: bytes) -> PieceModel:
    key = zlib.crc32(proto)
    if key not in _MODELS:
        _MODELS.clear()
        _MODELS[key] = PieceModel(proto)
    return _MODELS[key]


def _lists(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array((starts - starts[0]).astype(np.int32)), pa.array(ids.astype(np.int32)))


def _encode_long(texts: DataFrame, shared, chunk_chars: int) -> DataFrame:
    """``(digest, ids)`` of distinct long texts, each encoded by as many tasks as it has chunks."""
    state = "struct<back: int, ahead: int>"

    def cut(batches):
        margin = _model(shared.value).longest
        for digests, whole in text_batches(batches):
            for digest, text in zip(digests.to_pylist(), map(plain, whole.to_pylist()), strict=True):
                for no, at in enumerate(range(0, len(text), chunk_chars)):
                    before = max(0, at - margin)
                    row = {"digest": digest, "no": no, "start": at - before, "size": min(chunk_chars, len(text) - at)}
                    yield pa.RecordBatch.from_pylist([row | {"chunk": text[before : at + chunk_chars + margin]}], cut_schema)

    def transfers(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                pairs = _model(shared.value).transfer(r["chunk"], r["start"], r["start"] + r["size"])
                steps = [{"a": {"back": a[0], "ahead": a[1]}, "b": {"back": b[0], "ahead": b[1]}} for a, b in pairs]
                rows.append({"digest": r["digest"], "no": r["no"], "steps": steps})
            yield pa.RecordBatch.from_pylist(rows, step_schema)

    def traces(batches):
        for batch in batches:
            for r in batch.to_pylist():
                ends = [(r[k]["back"], r[k]["ahead"]) for k in ("entry", "leave")]
                ids = _model(shared.value).trace(r["chunk"], r["start"], r["start"] + r["size"], *ends)
                columns = [pa.array([r["digest"]]), pa.array([r["no"]]), _lists(ids, np.array([0, len(ids)]))]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "no", "ids"])

    pair = pa.struct([("back", pa.int32()), ("ahead", pa.int32())])
    cut_schema = pa.schema([("digest", pa.string()), ("no", pa.int64()), ("start", pa.int64()), ("size", pa.int64()), ("chunk", pa.string())])
    step_schema = pa.schema([("digest", pa.string()), ("no", pa.int64()), ("steps", pa.list_(pa.struct([("a", pair), ("b", pair)])))])

    matrix = f"array<struct<a: {state}, b: {state}>>"

    def plainly(steps) -> Matrix:
        return [((*s.a,), (*s.b,)) for s in steps]

    @F.udf(matrix)
    def product(parts):
        return parts[0].steps if len(parts) == 1 else combined(*(plainly(p.steps) for p in parts))

    @F.udf(f"array<struct<entry: {state}, leave: {state}>>")
    def settled(parts, entry, leave):
        if len(parts) == 1:
            return [(entry, leave)]
        middle = middle_state(*(plainly(p.steps) for p in parts), (*entry,), (*leave,))
        return [(entry, middle), (middle, leave)]

    chunks = texts.mapInArrow(cut, "digest string, no bigint, start bigint, size bigint, chunk string")
    chunks = chunks.repartition("digest", "no").checkpoint()
    # Neighbouring matrices are combined in rounds, two at a time, up to one for each text.
    matrices = chunks.mapInArrow(transfers, f"digest string, no bigint, steps {matrix}")
    pairs, count = [], 1 + (chunks.agg(F.max("no")).first()[0] or 0)
    while count > 1:
        members = F.array_sort(F.collect_list(F.struct("no", "steps"))).alias("parts")
        pairs.append(matrices.groupBy("digest", F.shiftright("no", 1).alias("no")).agg(members).checkpoint())
        matrices, count = pairs[-1].select("digest", "no", product("parts").alias("steps")), (count + 1) // 2
    # On the way back each round settles the state in the middle of every pair.
    whole = F.filter("steps", lambda s: (s.a == F.struct(*map(F.lit, START))) & (s.b.ahead == 0))[0]
    bounds = matrices.select("digest", "no", whole.alias("s")).select("digest", "no", F.col("s.a").alias("entry"), F.col("s.b").alias("leave"))
    for level in reversed(pairs):
        halves = level.join(bounds, ["digest", "no"]).select("digest", "no", F.posexplode(settled("parts", "entry", "leave")).alias("at", "state"))
        bounds = halves.select("digest", (2 * F.col("no") + F.col("at")).alias("no"), "state.entry", "state.leave").checkpoint()
    traced = chunks.join(bounds, ["digest", "no"]).mapInArrow(traces, "digest string, no bigint, ids array<int>")
    parts = traced.groupBy("digest").agg(F.array_sort(F.collect_list(F.struct("no", "ids"))).alias("parts"))
    return parts.select("digest", F.flatten("parts.ids").alias("ids"))


def encode_documents(
    docs: DataFrame, model_proto: bytes, *, chunk_chars: int = CHUNK_CHARS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and ``ids``, the model's piece ids of each whole text, without begin or end.

    Texts longer than ``chunk_chars`` are encoded in chunks, with the same ids. A null text counts as
    empty and has no ids; repeated rows stay; other columns of ``docs`` are not read.
    """
    work_root(docs.sparkSession)
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model_proto)

    def encode(batches):
        for keys, texts in text_batches(batches):
            yield pa.RecordBatch.from_arrays([keys, _lists(*_model(shared.value).encode(texts))], [id_col, "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    short = rows.where(~is_long).mapInArrow(encode, f"`{id_col}` {id_type}, ids array<int>")
    digested = rows.where(is_long).withColumn("digest", F.sha2("text", 256))
    distinct = digested.select("digest", "text").dropDuplicates(["digest"])
    encoded = digested.select(id_col, "digest").join(_encode_long(distinct, shared, chunk_chars), "digest")
    return short.union(encoded.select(id_col, "ids"))


def decode_documents(encoded: DataFrame, model_proto: bytes, *, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col``, ``ids_col`` and ``text``, the text that the ids stand for; null ids give the empty text."""
    ship_library(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(model_proto)

    def decode(batches):
        for batch in batches:
            lists = pc.fill_null(batch.column(1), pa.scalar([], batch.column(1).type)) if batch.column(1).null_count else batch.column(1)
            starts = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(lists)), dtype=np.int64)])
            texts = _model(shared.value).decode(np.asarray(lists.flatten()), starts)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, texts.cast(pa.string())], [id_col, ids_col, "text"])

    id_type = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids_col).mapInArrow(decode, f"`{id_col}` {id_type}, `{ids_col}` array<int>, text string")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of the whole ``documents`` table, and the texts decoded from them."""
    model = (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
    return decode_documents(encode_documents(read_table(spark, data_dir, "documents"), model), model)
