"""Token-id files whose documents can be read one at a time.

A file holds one independent zstandard frame per document (its ids as little-endian unsigned 32-bit
integers) and ends with two skippable frames that plain zstandard readers pass over: the document
ids (64-bit integers, then one byte each that is 0 for a missing id), and a seek table in the public zstandard seekable format, with the compressed size, the plain
size and a checksum of every frame. A reader fetches the two tables from the file's end and then
only the frames it wants.

Files are written by the executors with :mod:`pyarrow.fs`, so the folder may be any shared storage it
opens (``file:``, ``hdfs:``, ``s3:``). A repeated or speculative task writes a file of its own; only
files of committed tasks are in the manifest.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ticksnap.llm.batches import text_batches
from ticksnap.llm.vocab import CachedEncoder
from ticksnap.session import new_run_dir, ship_library
from ticksnap.sources.tables import read_table

_IDS_MAGIC = 0x184D2A50
_SEEK_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_FOOTER = struct.Struct("<IBI")
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_ENCODERS: dict[int, CachedEncoder] = {}


def _store(path: str) -> tuple[fs.FileSystem, str]:
    if ":" not in path.split("/")[0]:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_frames(path: str, documents: Iterable[tuple[int | None, bytes]]) -> None:
    """Write ``(document id, id bytes)`` pairs as one file."""
    store, name = _store(path)
    packer = zstandard.ZstdCompressor(level=1, write_checksum=True)
    doc_ids, entries = [], []
    with store.open_output_stream(name, compression=None) as out:
        for doc_id, data in documents:
            frame = packer.compress(data)
            out.write(frame)
            doc_ids.append(doc_id)
            entries.append((len(frame), len(data), _checksum(data)))
        keys = np.array([x or 0 for x in doc_ids], "<i8").tobytes() + bytes(x is not None for x in doc_ids)
        out.write(struct.pack("<II", _IDS_MAGIC, len(keys)) + keys)
        table = np.array(entries, _ENTRY).tobytes() + _FOOTER.pack(len(entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        out.write(struct.pack("<II", _SEEK_MAGIC, len(table)) + table)


def read_frames(path: str, wanted: set[int | None] | None = None) -> Iterator[tuple[int | None, bytes]]:
    """``(document id, id bytes)`` of all documents of a file, or of ``wanted`` ones only, in order.

    Raises ``ValueError`` where a frame does not match its checksum.
    """
    store, name = _store(path)
    unpacker = zstandard.ZstdDecompressor()
    with store.open_input_file(name) as file:
        size = file.size()
        n, _, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _FOOTER_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table_at = size - _FOOTER.size - n * _ENTRY.itemsize
        entries = np.frombuffer(file.read_at(n * _ENTRY.itemsize, table_at), _ENTRY)
        keys = file.read_at(n * 9, table_at - 8 - n * 9)
        doc_ids = [x if known else None for x, known in zip(np.frombuffer(keys, "<i8", n).tolist(), keys[n * 8 :], strict=True)]
        ends = np.cumsum(entries["packed"], dtype=np.int64)
        for i, doc_id in enumerate(doc_ids):
            if wanted is not None and doc_id not in wanted:
                continue
            packed = int(entries["packed"][i])
            data = unpacker.decompress(file.read_at(packed, int(ends[i]) - packed))
            if _checksum(data) != entries["checksum"][i]:
                raise ValueError(f"document {doc_id} in {path} is damaged")
            yield doc_id, data


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all documents and write them to ``folder`` in ascending order of their ids.

    Returns the manifest, also stored in ``folder``: ``file`` (its place in the order), ``path``, ``n_docs``, ``n_missing``
    (documents without an id), ``first_id`` and ``last_id`` (of the others), ``n_tokens`` and ``start`` (tokens in all files
    before it). ``end_id`` follows the ids of every document. A null text counts as empty; rows with equal ids
    stand side by side; documents without an id come first. Without documents there are no files. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(tokenizer_json)
    key = zlib.crc32(tokenizer_json.encode())
    end = np.uint32(end_id).tobytes()

    def write(batches):
        from pyspark import TaskContext

        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = CachedEncoder(shared.value)
        part, totals, span = TaskContext.get().partitionId(), [0, 0, 0], [None, None]

        def documents():
            for ids, texts in text_batches(batches, 8 << 20):  # repeated words are looked up once a batch
                tokens, starts = _ENCODERS[key].encode(texts)
                bounds = starts.tolist()
                for doc_id, a, b in zip(ids.to_pylist(), bounds[:-1], bounds[1:], strict=True):
                    totals[0] += 1
                    totals[1] += b - a + 1
                    totals[2] += doc_id is None
                    span[:] = doc_id if span[0] is None else span[0], doc_id
                    yield doc_id, tokens[a:b].tobytes() + end

        rows = documents()
        first = next(rows, None)
        if first is not None:
            path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.ids.zst"
            write_frames(path, (x for some in ([first], rows) for x in some))
            row = [part, path, totals[0], totals[2], *span, totals[1]]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, [pa.int64(), pa.string(), *[pa.int64()] * 5], strict=True)], names)

    names = ["file", "path", "n_docs", "n_missing", "first_id", "last_id", "n_tokens"]
    store, name = _store(folder)
    store.create_dir(name, recursive=True)
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    written = ordered.mapInArrow(write, "file bigint, path string, n_docs bigint, n_missing bigint, first_id bigint, last_id bigint, n_tokens bigint")
    written.write.parquet(f"{folder}/manifest")
    # One row per file: small enough for one task at any size of the corpus.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")
    return spark.read.parquet(f"{folder}/manifest").select("*", start)


def read_documents(manifest: DataFrame, doc_ids: Iterable[int | None]) -> dict[int | None, list[np.ndarray]]:
    """The token ids of some documents; of several with one id, all. ``None`` asks for those without an id.

    Only files whose range of ids can hold one of them are opened, and only the frames asked for are read.
    """
    wanted, found = set(doc_ids), {}
    ids = [x for x in wanted if x is not None]
    holds = F.exists(F.array(*map(F.lit, ids)).cast("array<bigint>"), lambda x: x.between(F.col("first_id"), F.col("last_id")))
    holds = F.coalesce(holds, F.lit(False)) | (F.lit(None in wanted) & (F.col("n_missing") > 0))
    for row in manifest.where(holds).orderBy("file").select("path").collect():
        for doc_id, data in read_frames(row["path"], wanted):
            found.setdefault(doc_id, []).append(np.frombuffer(data, "<u4"))
    return found


def read_token_files(manifest: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Each document as it stands in the files of a manifest.

    Columns: ``id_col``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` (of the
    little-endian ids, unsigned).
    """
    ship_library(manifest.sparkSession)

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = [(doc_id, len(data) // 4, zlib.crc32(data)) for doc_id, data in read_frames(path)]
                ids, counts, sums = zip(*rows, strict=True)
                ids, counts = pa.array(ids, pa.int64()), np.array(counts, np.int64)
                starts = start + np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids, starts, counts, sums)], [id_col, "start", "n_tokens", "ids_crc32"]
                )

    schema = f"`{id_col}` bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    tasks = manifest.sparkSession.sparkContext.defaultParallelism * 4
    return manifest.select("path", "start").repartition(tasks).mapInArrow(read, schema)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files under the work folder and read them back."""
    vocabulary = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    folder = new_run_dir(spark, "token-files")
    manifest = write_token_files(read_table(spark, data_dir, "documents"), folder, vocabulary.read_text(), end_id=2)
    return read_token_files(manifest)
