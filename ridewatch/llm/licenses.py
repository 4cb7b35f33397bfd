"""Licence scans: where texts quote known licence notices, by matching statistics.

The words of all notices make one generalised suffix automaton. A text is streamed through it word
by word, which gives at each word the longest run of notice words that ends there. Long runs of one
notice, in its order, are chained; a notice of which enough is covered labels the text. Short
phrases that name a licence are notices too, and count wherever all their words stand together.

Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased. Null and empty
texts have no words and no labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridewatch.llm.tables import slices
from ridewatch.llm.words import ALNUM, hash_words, window_hashes

#: Phrases that name a licence, with its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Notices that licences ask for, or usual short forms of them, with their labels.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "mit-notice": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
}
#: A run counts for a chain from so many words on, and a notice from such a share of its words.
MIN_RUN = 3
MIN_COVER = 0.8


@dataclass
class State:
    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    #: (notice, words of it up to here): how many words before that are the same at most
    ends: dict[tuple[int, int], int] = field(default_factory=dict)


class SuffixAutomaton:
    """All runs of words of several word sequences."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.states = [State(0)]
        for k, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.states[last].ends[k, at] = self.states[last].length
        by_length = sorted(self.states[1:], key=lambda s: s.length)
        # A run that ends somewhere has all its suffixes end there; and where a suffix ends, fewer words are the same.
        for state in reversed(by_length):
            for end in state.ends if state.link > 0 else ():
                self.states[state.link].ends[end] = self.states[state.link].length
        for state in by_length:
            state.ends = self.states[state.link].ends | state.ends

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        known = states[last].next.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is None:
            states.append(State(states[last].length + 1))
            new = len(states) - 1
        at = last
        while at >= 0 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].link
        link = 0
        if at >= 0:
            link = states[at].next[word]
            if states[link].length != states[at].length + 1:
                states.append(State(states[at].length + 1, states[link].link, dict(states[link].next)))
                old, link = link, len(states) - 1
                states[old].link = link
                while at >= 0 and states[at].next.get(word) == old:
                    states[at].next[word] = link
                    at = states[at].link
        if known is not None:
            return link
        states[new].link = link
        return new

    def stream(self, words: list[int]) -> Iterator[tuple[int, State]]:
        """For each word, how many words up to it are a run of some sequence, and the run's state."""
        at = length = 0
        for word in words:
            while at and word not in self.states[at].next:
                at = self.states[at].link
                length = self.states[at].length
            if word in self.states[at].next:
                at, length = self.states[at].next[word], length + 1
            yield length, self.states[at]


class LicenceScanner:
    """Finds phrases and notices in the hashed words of a text."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES) -> None:
        texts = [*phrases, *(t for group in notices.values() for t in group)]
        self.labels = [*phrases.values(), *(label for label, group in notices.items() for _ in group)]
        self.phrases = len(phrases)
        words = hash_words(pa.array(texts), ALNUM)
        self.notices = [words.hashes[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.automaton = SuffixAutomaton(self.notices)
        pairs = [window_hashes(np.array(n, np.uint64), 2) for n in self.notices]
        self.pairs = np.unique(np.concatenate(pairs))

    def runs(self, hashes: np.ndarray) -> list[tuple[int, int]]:
        """Where two or more words in a row might match: a match of two words is a pair of some notice."""
        seen = window_hashes(hashes, 2)
        place = np.minimum(np.searchsorted(self.pairs, seen), len(self.pairs) - 1)
        turns = np.flatnonzero(np.diff(np.concatenate(([0], (self.pairs[place] == seen).astype(np.int8), [0]))))
        return [(int(a), int(b) + 1) for a, b in turns.reshape(-1, 2)]

    def scan(self, hashes: np.ndarray, runs: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], dict[int, float]]:
        """Places ``(start, phrase)`` of whole phrases, and the covered share by notice."""
        places: list[tuple[int, int]] = []
        pieces: dict[int, list[tuple[int, int, int]]] = {}  # by notice: text end, notice end, words
        for start, end in runs:
            for i, (length, state) in enumerate(self.automaton.stream(hashes[start:end].tolist()), start + 1):
                for (k, upto), same in state.ends.items():
                    same = min(length, same)
                    if k < self.phrases:
                        if upto == len(self.notices[k]) <= same:
                            places.append((i - upto, k))
                    elif same >= MIN_RUN:
                        found = pieces.setdefault(k, [])
                        if found and found[-1][0] == i - 1 and found[-1][1] == upto - 1:
                            found.pop()
                        found.append((i, upto, same))
        return places, {k: self._chain(k, found) for k, found in pieces.items()}

    def _chain(self, notice: int, pieces: list[tuple[int, int, int]]) -> float:
        """The largest share of a notice that pieces cover in its order, within twice its length of text."""
        size, best = len(self.notices[notice]), [0] * len(pieces)
        for j, (text, upto, words) in enumerate(pieces):
            best[j] = words
            for i in range(j - 1, -1, -1):
                if pieces[i][0] <= text - 2 * size:
                    break
                if pieces[i][0] <= text - words and pieces[i][1] <= upto - words:
                    best[j] = max(best[j], best[i] + words)
        return max(best) / size


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row per document: ``doc_id, n_words, places, base_labels, notices``.

    ``places`` are the starts of whole phrases, ``base_labels`` their labels, and ``notices`` maps the
    labels of notices to the largest share covered, from ``MIN_COVER`` on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(phrases, notices)
        for batch in slices(batches):
            words = hash_words(batch.column("text"), ALNUM)
            first = words.first.tolist()
            runs: dict[int, list[tuple[int, int]]] = {}
            found = scanner.runs(words.hashes)
            for row, (a, b) in zip((np.searchsorted(words.first, [r[0] for r in found], "right") - 1).tolist(), found, strict=True):
                while a < b:  # a run can go on into the next text
                    runs.setdefault(row, []).append((a, min(b, first[row + 1])))
                    a, row = first[row + 1], row + 1
            places, base, covered = [], [], []
            for row in range(batch.num_rows):
                at, shares = scanner.scan(words.hashes, runs[row]) if row in runs else ([], {})
                places.append(sorted(i - first[row] for i, _ in at))
                base.append(sorted({scanner.labels[k] for _, k in at}))
                best: dict[str, float] = {}
                for k, share in shares.items():
                    if share >= MIN_COVER:
                        best[scanner.labels[k]] = max(share, best.get(scanner.labels[k], 0.0))
                covered.append(sorted(best.items()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), pa.array(places, pa.list_(pa.int64())), pa.array(base, pa.list_(pa.string())), pa.array(covered, pa.map_(pa.string(), pa.float64()))],
                names=["doc_id", "n_words", "places", "base_labels", "notices"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, places array<long>, base_labels array<string>, notices map<string,double>")
