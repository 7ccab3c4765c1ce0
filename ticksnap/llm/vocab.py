"""Byte-level BPE encoding through the ``tokenizers`` library, with a cache of repeated words.

A byte-level BPE model first cuts text into pre-tokens and never merges across their borders. A
space that has a non-blank on either side always starts a new pre-token, so text can be cut there,
each distinct unit encoded once, and the results joined: the ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticksnap.llm.batches import raw_bytes, split_pieces

#: White space around a space that has no non-blank neighbour, where cutting would change the result.
_BLANK = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_UNSAFE = f"(^|{_BLANK}) ({_BLANK}|$)"
_CUT = re.compile(r"(?<=\S)(?= )|(?= \S)")
_SPACE, _EMPTY = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
_JOINED = 500
#: Units that start a pre-token wherever they stand: a space and then a non-blank.
_JOINABLE = f"^ [^{_BLANK[1:]}"
#: A comma or stop at the end of a unit, after a letter.
_MARKED = r"(?s)^(.*\p{L})[,.]$"


class UnitCache:
    """Remembers what ``encode`` makes of up to ``capacity`` distinct strings.

    When it is full it is emptied and fills again, so memory stays bounded and results never depend on it.
    """

    def __init__(self, encode: Callable[[list[str]], list], capacity: int = 300_000):
        self.encode, self.capacity = encode, capacity
        self.known: dict[str, object] = {}

    def __call__(self, units: list[str]) -> list:
        found = list(map(self.known.get, units))
        missing = [i for i, x in enumerate(found) if x is None]
        if missing:
            new = self.encode([units[i] for i in missing])
            if len(self.known) + len(missing) > self.capacity:
                self.known.clear()
            for i, made in zip(missing, new, strict=True):
                found[i] = self.known[units[i]] = made
        return found


def gathered(found: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 4-byte ids of ``found[code]`` for all codes, in one array, and how many each code has."""
    lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
    lists = pa.LargeListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)])), pa.array(np.frombuffer(b"".join(found), np.uint32))
    )
    return np.asarray(lists.take(pa.array(codes)).flatten()), lengths[codes]


class IdTable:
    """The ids that ``encode`` gives for up to ``capacity`` distinct strings, looked up a whole array at a time.

    ``encode`` returns one list of ids for each string of an array. A full table is emptied and fills again.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.LargeListArray], capacity: int):
        self.encode, self.capacity = encode, capacity
        self.units, self.lists = pa.array([], pa.large_string()), pa.array([], pa.large_list(pa.uint32()))

    def __call__(self, units: pa.Array) -> pa.LargeListArray:
        """The ids of each of ``units``, which are distinct."""
        at = pc.index_in(units, value_set=self.units)
        missing = np.asarray(at.is_null())
        places = np.asarray(at.fill_null(0)).astype(np.int64)
        if not missing.any():
            return self.lists.take(pa.array(places))
        new = units.filter(pa.array(missing))
        made = self.encode(new)
        places[missing] = len(self.lists) + np.arange(len(new))
        lists = pa.concat_arrays([self.lists, made])
        if len(lists) > self.capacity:
            self.units, self.lists = new, made
        else:
            self.units, self.lists = pa.concat_arrays([self.units, new]), lists
        return lists.take(pa.array(places))


class CachedEncoder:
    """Encodes texts with one tokenizer, each distinct unit once while the caches hold it.

    ``known`` maps units to their token counts beforehand.
    """

    def __init__(self, tokenizer_json: str, known: dict[str, int] | None = None, capacity: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known = known or {}
        self.ids = IdTable(self._encoded, capacity)
        self.lengths = UnitCache(lambda units: self._made(units, self.lengths, lambda ids: len(ids) // 4), capacity)
        added = {i: len(t.content.encode()) for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # one character of a token's name stands for one byte
            self.token_bytes[i] = added.get(i, len(token))

    def _made(self, units: list[str], cache: UnitCache, store: Callable) -> list:
        """What ``store`` makes of each unit's ids. A comma or stop after a letter is a pre-token of its own, so
        the word before it is looked up by itself."""
        words = [u[:-1] if len(u) > 2 and u[-1] in ",." and u[-2].isalpha() else u for u in units]
        new = [word for word in {*words, ",", "."} if word not in cache.known]
        found = dict(zip(new, map(store, self.encode_units(new)), strict=True))
        made = [found[word] if word in found else cache.known[word] for word in words]
        marks = {mark: found[mark] if mark in found else cache.known[mark] for mark in ",."}
        return [x if len(word) == len(u) else x + marks[u[-1]] for u, word, x in zip(units, words, made, strict=True)]

    def encode_units(self, units: list[str]) -> list[bytes]:
        """The ids of each unit, 4 bytes each."""
        out = [b""] * len(units)
        joinable, alone = [], []
        for i, unit in enumerate(units):
            (joinable if len(unit) > 1 and unit[0] == " " and not unit[1].isspace() else alone).append(i)
        for i, coded in zip(alone, self._batch([units[i] for i in alone]), strict=True):
            out[i] = np.array(coded.ids, np.uint32).tobytes()
        groups = [joinable[i : i + _JOINED] for i in range(0, len(joinable), _JOINED)]
        for group, coded in zip(groups, self._batch(["".join([units[i] for i in g]) for g in groups]), strict=True):
            ids = np.array(coded.ids, np.uint32)
            ends = np.cumsum([len(units[i].encode()) for i in group])
            at = 4 * (np.searchsorted(np.cumsum(self.token_bytes[ids]), ends, "left") + 1)
            data, start = ids.tobytes(), 0
            for i, end in zip(group, at.tolist(), strict=True):
                out[i] = data[start:end]
                start = end
        return out

    def _encoded(self, units: pa.Array) -> pa.LargeListArray:
        """The ids of each unit. Those that begin with a space and a word are encoded in groups, joined."""
        joinable = np.asarray(pc.match_substring_regex(units, _JOINABLE))
        order = np.concatenate([np.flatnonzero(joinable), np.flatnonzero(~joinable)])
        n = int(joinable.sum())
        data, offsets = raw_bytes(units.take(pa.array(order)))
        cuts = offsets[[*range(0, n, _JOINED), *range(n, len(offsets))]].tolist()
        texts = [data[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        ids = np.concatenate([np.zeros(0, np.uint32), *[np.array(x.ids, np.uint32) for x in self._batch(texts)]])
        ends = np.concatenate([[0], np.cumsum(self.token_bytes[ids])])
        lists = pa.LargeListArray.from_arrays(pa.array(np.searchsorted(ends, offsets, "left")), pa.array(ids))
        return lists.take(pa.array(np.argsort(order)))

    def _unit_ids(self, units: pa.Array) -> pa.LargeListArray:
        """The ids of each unit. A comma or stop after a letter is a pre-token of its own, so the word before it is
        looked up by itself."""
        marked = np.asarray(pc.match_substring_regex(units, _MARKED))
        parts = pc.replace_substring_regex(units, _MARKED, r"\1")
        stops = np.asarray(pc.ends_with(units, "."))
        coded = pa.concat_arrays([parts, pa.array([",", "."], pa.large_string())]).dictionary_encode()
        codes = np.asarray(coded.indices).astype(np.int64)
        found = self.ids(coded.dictionary)
        sizes = np.asarray(pc.list_value_length(found))
        marks = np.where(stops, codes[-1], codes[-2])
        pairs = np.stack([codes[:-2], marks], 1)[np.stack([np.ones(len(units), bool), marked], 1)]
        lengths = sizes[codes[:-2]] + np.where(marked, sizes[marks], 0)
        ids = found.take(pa.array(pairs)).flatten()
        return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)])), ids)

    def _batch(self, texts: list[str]):
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else []

    def _units(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Codes of all units in order, the distinct units, and each text's first unit."""
        unsafe = np.asarray(pc.match_substring_regex(texts, _UNSAFE))
        pieces, starts = split_pieces(texts)
        first = np.zeros(len(pieces), bool)
        first[starts[:-1]] = True
        coded = pieces.dictionary_encode()
        codes = np.asarray(coded.indices).astype(np.int64)
        words, firsts = coded.dictionary, pieces.take(pa.array(starts[:-1]))
        names = pa.concat_arrays([pc.binary_join_element_wise(_EMPTY, words, _SPACE), firsts])
        codes[first] = np.arange(len(words), len(names))
        if not unsafe.any():
            return codes, names, starts
        parts, counts, cut = [], np.diff(starts), []
        for i, text in enumerate(texts):
            if unsafe[i]:
                own = _CUT.split(text.as_py())
                parts.append(len(names) + len(cut) + np.arange(len(own)))
                cut += own
                counts[i] = len(own)
            else:
                parts.append(codes[starts[i] : starts[i + 1]])
        names = pa.concat_arrays([names, pa.array(cut, pa.large_string())])
        return np.concatenate(parts), names, np.concatenate([[0], np.cumsum(counts)])

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        codes, units, starts = self._units(texts)
        names = units.to_numpy(zero_copy_only=False)
        lengths = np.zeros(len(names), np.int64)
        used = np.unique(codes)
        rare = []
        for i in used.tolist():
            n = self.known.get(names[i])
            if n is None:
                rare.append(i)
            else:
                lengths[i] = n
        if rare:
            lengths[rare] = self.lengths([names[i] for i in rare])
        total = np.concatenate([[0], np.cumsum(lengths[codes])])
        return total[starts[1:]] - total[starts[:-1]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in one array, and where each text starts in it (with the end)."""
        codes, units, starts = self._units(texts)
        used, codes = np.unique(codes, return_inverse=True)
        lists = self._unit_ids(units.take(pa.array(used)))
        lengths = np.asarray(pc.list_value_length(lists))[codes]
        ids = np.asarray(lists.take(pa.array(codes)).flatten())
        return ids, np.concatenate([[0], np.cumsum(lengths)])[starts]
