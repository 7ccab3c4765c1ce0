"""License scan of documents with a generalised suffix automaton of license texts.

One automaton holds every run of words of all templates. Reading a document through it gives, at
each word, the longest run ending there that some template also has (the matching statistics). Long
matches are chained, in the order of both document and template, into the part of the template that the
document covers, so a license is found even where lines were dropped or reworded. Short phrases that name a license are in
the same automaton and are reported wherever their words stand together.
"""

from __future__ import annotations

from bisect import bisect_left
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksnap.llm.batches import ALNUM_LOWER, split_words, text_batches
from ticksnap.session import ship_library
from ticksnap.sources.tables import read_table

#: Phrases that name a license, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices and names of licenses, by label. Whole license texts are files in the folder ``license_texts``.
NOTICES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction, including"
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation, either version 3 of the License,"
        " or (at your option) any later version.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met: Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "cc-by": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
}

#: Shorter matches are chance, except where a template itself is that short.
MIN_MATCH = 5
#: A license is named when this share of one of its templates is covered.
MIN_COVERAGE = 0.5


def license_templates() -> dict[str, list[str]]:
    """All notices and whole license texts, by label; a text's label is the name of its file."""
    templates = {label: list(texts) for label, texts in NOTICES.items()}
    for file in sorted(files("ticksnap.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        templates.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return templates


def words_of(text: str) -> list[str]:
    return text.encode().translate(ALNUM_LOWER).decode().split()


class SuffixAutomaton:
    """All runs of words of several texts, built one word at a time.

    ``longest``, ``links`` and ``steps`` are the usual length, suffix link and transitions of each state;
    ``places`` are the ``(text, position)`` pairs where the state's runs end.
    """

    def __init__(self, texts: list[list[int]]):
        self.longest, self.links, self.steps = [0], [-1], [{}]
        self.places: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(texts):
            last = 0
            for position, word in enumerate(words):
                last = self._extend(last, word)
                self.places[last].add((number, position))
        for state in sorted(range(1, len(self.longest)), key=self.longest.__getitem__, reverse=True):
            self.places[self.links[state]] |= self.places[state]

    def _state(self, longest: int, link: int, steps: dict[int, int]) -> int:
        self.longest.append(longest)
        self.links.append(link)
        self.steps.append(steps)
        self.places.append(set())
        return len(self.longest) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the runs of ``state`` followed by ``word`` and no longer ones."""
        target = self.steps[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        part = self._state(self.longest[state] + 1, self.links[target], dict(self.steps[target]))
        self.links[target] = part
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = part
            state = self.links[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._state(self.longest[last] + 1, 0, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.links[last]
        self.links[new] = self._split(last, word) if last >= 0 else 0
        return new

    def matches(self, words: list[int]):
        """At each word, the state and length of the longest run ending there."""
        state = length = 0
        for word in words:
            while state and word not in self.steps[state]:
                state = self.links[state]
                length = self.longest[state]
            if word in self.steps[state]:
                state, length = self.steps[state][word], length + 1
            yield state, length


class LicenseScanner:
    """Finds phrases and covered template spans in sequences of words."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]]):
        named = [(words_of(p), label) for p, label in phrases.items()]
        whole = [(words_of(t), label) for label, texts in templates.items() for t in texts]
        self.words = {w: i + 1 for i, w in enumerate(sorted({w for words, _ in named + whole for w in words}))}
        texts = [[self.words[w] for w in words] for words, _ in named + whole]
        self.sizes, self.labels, self.n_phrases = [len(t) for t in texts], [x for _, x in named + whole], len(named)
        self.automaton = SuffixAutomaton(texts)
        #: Phrases that end wherever a state's run ends: its own and those of its suffix link.
        self.ends: list[list[int]] = [[] for _ in self.automaton.steps]
        for number in range(self.n_phrases):
            *_, (state, _) = self.automaton.matches(texts[number])
            self.ends[state].append(number)
        for state in sorted(range(1, len(self.ends)), key=self.automaton.longest.__getitem__):
            self.ends[state] += self.ends[self.automaton.links[state]]
        self.after = [np.append(t[1:], -1).tolist() for t in texts]
        self.needed = [min(MIN_MATCH, n) for n in self.sizes]
        self.least = min(self.needed[self.n_phrases :], default=MIN_MATCH)
        #: Words that are neighbours in some text, and in one shorter than a match.
        self.pairs, self.short = (np.zeros((len(self.words) + 1,) * 2, bool) for _ in range(2))
        for text in texts:
            self.pairs[text[:-1], text[1:]] = True
            self.short[text[:-1], text[1:]] |= len(text) < MIN_MATCH

    def scan(self, codes: np.ndarray) -> tuple[list[tuple[int, int]], dict[int, tuple[float, int, int]]]:
        """``(start, phrase)`` places; for each template found its covered share and where that begins and ends.

        ``codes`` are the document's words as numbered in ``words``, others zero. Only runs of words whose
        neighbours are neighbours in some template can match, and the automaton reads no others.
        """
        places: list[tuple[int, int]] = []
        spans: dict[int, list[tuple[int, int, int]]] = {}
        linked = np.concatenate([[False], self.pairs[codes[:-1], codes[1:]], [False]])
        short = np.concatenate([[0], np.cumsum(self.short[codes[:-1], codes[1:]])])
        starts = np.flatnonzero(linked[1:] & ~linked[:-1])
        ends = np.flatnonzero(~linked[1:] & linked[:-1]) + 1
        useful = (ends - starts >= MIN_MATCH) | (short[ends - 1] > short[starts])
        for a, b in zip(starts[useful].tolist(), ends[useful].tolist(), strict=True):
            run = codes[a:b].tolist()
            for i, (state, length) in enumerate(self.automaton.matches(run)):
                places += [(a + i + 1 - self.sizes[x], x) for x in self.ends[state] if length >= self.sizes[x]]
                if length >= self.least:
                    for text, at, common in self._ending(state, length, run[i + 1] if i + 1 < len(run) else 0):
                        spans.setdefault(text, []).append((a + i + 1 - common, at + 1 - common, common))
        covered = {}
        for text, found in spans.items():
            covered[text] = chained(found) / self.sizes[text], min(d for d, _, _ in found), max(d + n for d, _, n in found)
        return places, covered

    def _ending(self, state: int, length: int, following: int):
        """``(template, position, length)`` of the longest match of each template place that ends here.

        A state's suffix links lead to places that share fewer of the last words.
        """
        seen: set[tuple[int, int]] = set()
        while state > 0 and length >= self.least:
            for text, position in self.automaton.places[state] - seen:
                if text >= self.n_phrases and length >= self.needed[text] and self.after[text][position] != following:
                    yield text, position, length
            seen, state = self.automaton.places[state], self.automaton.links[state]
            length = self.automaton.longest[state]

    def quoted(self, covered: dict[int, tuple[float, int, int]]) -> set[str]:
        """Labels of the templates that are covered far enough.

        Licenses quote each other, so of templates found in one stretch of the document the best covered one
        (of equals the longest) is named.
        """
        named: dict[int, tuple[int, int]] = {}
        for text, (share, a, b) in sorted(covered.items(), key=lambda x: (-x[1][0], -self.sizes[x[0]])):
            if share >= MIN_COVERAGE and all(2 * (min(b, d) - max(a, c)) <= b - a for c, d in named.values()):
                named[text] = a, b
        return {self.labels[text] for text in named}


def chained(spans: list[tuple[int, int, int]]) -> int:
    """The most template words that a document covers in order.

    ``spans`` are matches ``(document word, template word, length)``. Words of a match may be left out where it
    overlaps another one: what counts is the longest series of matched words that rises in both.
    """
    points = sorted({(d + k, -t - k) for d, t, n in spans for k in range(n)})
    lowest: list[int] = []  # for each length, the lowest template word that a series of it ends with
    for _, t in points:
        at = bisect_left(lowest, -t)
        lowest[at : at + 1] = [-t]
    return len(lowest)


_SCANNERS: dict[int, LicenseScanner] = {}


def license_scan(
    docs: DataFrame,
    *,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, list[str]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The licenses that each document names or quotes.

    Columns: ``id_col``, ``n_words``, ``n_base`` (places of ``phrases``), ``first_word`` and ``last_word`` (their
    smallest and largest start, null without any), ``base_labels`` (of phrases), ``labels`` (of quoted
    ``templates`` too, by default :func:`license_templates`), both sorted and comma-joined, and ``score``: the largest covered share of a template, 1
    where a phrase stands. A null text counts as empty; repeated rows stay; other columns are not read.
    """
    ship_library(docs.sparkSession)
    templates = license_templates() if templates is None else templates
    key = hash((tuple(phrases.items()), tuple((k, *v) for k, v in templates.items())))
    shared = docs.sparkSession.sparkContext.broadcast((phrases, templates))

    def scan(batches):
        if key not in _SCANNERS:
            _SCANNERS.clear()
            _SCANNERS[key] = LicenseScanner(*shared.value)
        scanner = _SCANNERS[key]
        for ids, texts in text_batches(batches):
            words = split_words(texts, ALNUM_LOWER)
            known = np.array([scanner.words.get(w, 0) for w in words.vocabulary.to_numpy(zero_copy_only=False)], np.int64)
            codes, bounds = known[words.codes] if len(known) else np.empty(0, np.int64), words.starts.tolist()
            rows = []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                places, covered = scanner.scan(codes[a:b])
                starts = [start for start, _ in places]
                named = {scanner.labels[text] for _, text in places}
                quoted = scanner.quoted(covered)
                score = 1.0 if places else max((share for share, _, _ in covered.values()), default=0.0)
                rows.append((b - a, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(named)), ",".join(sorted(named | quoted)), score))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64()], strict=True)]
            yield pa.RecordBatch.from_arrays([ids, *columns], names)

    names = [id_col, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [docs.schema[id_col].dataType.simpleString(), *["bigint"] * 4, "string", "string", "double"]
    schema = ", ".join(f"`{n}` {t}" for n, t in zip(names, types, strict=True))
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the whole ``documents`` table."""
    return license_scan(read_table(spark, data_dir, "documents"))
