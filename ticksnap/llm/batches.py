"""Arrow helpers shared by the text operators: bounded batches and vectorised word splitting.

Spark hands ``mapInArrow`` functions record batches of any text volume. :func:`text_batches` cuts
them into slices of bounded bytes, so a task's memory does not depend on how long documents are
(one document is never cut here). :func:`split_words` turns a slice into integer word codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20

_KEEP = bytes(range(256))
#: Bytes 9 to 13 become spaces: words are what stands between ASCII white space.
SPACED = bytes(32 if 9 <= b <= 13 else b for b in _KEEP)
#: As above, with A-Z in lower case.
SPACED_LOWER = SPACED.lower()
#: Only ASCII digits, ASCII letters (lowered) and bytes of other scripts stay; all else is a space.
ALNUM_LOWER = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in _KEEP).lower()


def text_batches(
    batches: Iterator[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """``(ids, texts)`` slices of two-column batches, each of about ``limit`` bytes of text.

    A null text becomes the empty text.
    """
    for batch in batches:
        ids, texts = batch.column(0), pc.fill_null(batch.column(1).cast(pa.large_string()), "")
        if not len(texts):
            continue
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        ends = ends - ends[0]
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
            yield ids.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # workers live on after the task


def raw_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts as one byte string, and the offsets of each text in it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None:
        return b"", offsets - offsets[0]
    return data.slice(int(offsets[0]), int(offsets[-1] - offsets[0])).to_pybytes(), offsets - offsets[0]


def recoded(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts with every byte replaced by its entry in ``table`` (which may change ASCII only)."""
    data, offsets = raw_bytes(texts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data.translate(table)))


@dataclass
class Words:
    """Words of some texts: ``codes[starts[i]:starts[i + 1]]`` index ``vocabulary`` for text ``i``."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def texts_of_words(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut at every single space: all pieces, empty ones too, and each text's first piece."""
    lists = pc.split_pattern(texts, pattern=" ")
    starts = np.asarray(lists.offsets, dtype=np.int64)
    return lists.flatten(), starts - starts[0]


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Words between spaces once every byte is replaced by its entry in ``table``."""
    pieces, starts = split_pieces(recoded(texts, table))
    filled = np.asarray(pc.binary_length(pieces)) > 0
    before = np.concatenate([[0], np.cumsum(filled)])
    coded = pieces.filter(pa.array(filled)).dictionary_encode()
    return Words(np.asarray(coded.indices), coded.dictionary, before[starts])


def sum_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values[starts[i]:starts[i + 1]]``, as 64-bit integers or doubles."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[starts[1:]] - total[starts[:-1]]
