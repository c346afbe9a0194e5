"""Find license notices in texts: exact phrases, and short notices with a few typing errors.

A notice that is matched with at most k errors and is cut into k + 1 parts has one part without an
error. An automaton over the parts of all notices therefore finds every place worth a closer look;
there, bounded-error matching checks the whole notice and gives its span.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carepulse.llm.batches import documents_frame

#: Words of a phrase that must stand one after the other, and the label they give.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Short notices, as words, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the gnu general public license version 2": "gpl-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2 0": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution 4 0 international": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "eclipse public license version 2 0": "epl-2",
    "all rights reserved": "all-rights-reserved",
}
#: One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 14
#: Longest part of a text that is searched at once, in lengths of the notice.
WINDOW = 16

# ASCII letters in lower case; other ASCII characters but digits become a space.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class Notice(NamedTuple):
    """A found notice: its label, its first word, the word after its last, errors and share of right characters."""

    label: str
    first_word: int
    end_word: int
    errors: int
    likeness: float


def normal_words(text: str) -> str:
    """The words of a text, each with a space on both sides; one character stands for one byte."""
    words = text.encode().translate(_WORDS).split()
    return f" {b' '.join(words).decode('latin-1')} " if words else " "


def word_numbers(words: str, places: list[int]) -> list[int]:
    """How many spaces stand before each place."""
    if not places:
        return []
    spaces = np.flatnonzero(np.frombuffer(words.encode("latin-1"), np.uint8) == 32)
    return np.searchsorted(spaces, places).tolist()


class Scanner:
    """Searches normalised texts for a set of notices."""

    def __init__(self, notices: dict[str, str]):
        import ahocorasick
        import regex

        self.seeds = ahocorasick.Automaton()
        self.notices = []
        parts: dict[str, list[tuple[int, int]]] = {}
        for text, label in notices.items():
            errors = len(text) // CHARS_PER_ERROR
            pattern = regex.compile(f"(?be)(?:{regex.escape(text, literal_spaces=True)}){{e<={errors}}}")
            step = -(-len(text) // (errors + 1))
            for at in range(0, len(text), step):
                parts.setdefault(text[at : at + step], []).append((len(self.notices), at))
            self.notices.append((text, label, errors, pattern))
        for part, where in parts.items():
            self.seeds.add_word(part, (len(part), where))
        self.seeds.make_automaton()

    def matches(self, k: int, words: str, start: int, end: int) -> Iterator:
        """Matches of notice ``k`` in a window: the best one, then those before and behind it."""
        text, _, errors, pattern = self.notices[k]
        windows = [(start, end)]
        while windows:
            a, b = windows.pop()
            # A match lacks at most ``errors`` characters of the notice.
            m = pattern.search(words, a, b) if b - a >= len(text) - errors else None
            if m:
                yield m
                windows += [(a, m.start()), (m.end(), b)]

    def find(self, words: str) -> list[Notice]:
        """Notices in ``normal_words`` of a text; of overlapping ones those with the fewest errors."""
        reach: dict[int, list[list[int]]] = {}
        for end, (size, where) in self.seeds.iter(words):
            for k, at in where:
                text, _, errors, _ = self.notices[k]
                start = end + 1 - size - at
                a, b = max(0, start - errors), min(len(words), start + len(text) + errors)
                spans = reach.setdefault(k, [])
                if spans and a <= spans[-1][1] and a >= spans[-1][0]:
                    spans[-1][1] = max(b, spans[-1][1])
                else:
                    spans.append([a, b])
        found = []
        for k, spans in reach.items():
            label = self.notices[k][1]
            reaches = len(self.notices[k][0]) + self.notices[k][2]
            for a, b in spans:
                # Long windows are searched in parts that share the length of a match, so that the
                # search for the best one stays short however often a text repeats a notice.
                for c in range(a, b, WINDOW * reaches):
                    for m in self.matches(k, words, c, min(b, c + (WINDOW + 1) * reaches)):
                        found.append((sum(m.fuzzy_counts), m.start(), m.end(), label))
        # Kept notices never overlap, so their order by start is also that by end.
        kept: list[tuple[int, int, int, str]] = []
        for errors, a, b, label in sorted(found, key=lambda f: (f[0], f[1] - f[2], f[1], f[3])):
            at = bisect_left(kept, (a,))
            if (at == len(kept) or b <= kept[at][0]) and (at == 0 or kept[at - 1][1] <= a):
                kept.insert(at, (a, b, errors, label))
        if not kept:
            return []
        first, last = (word_numbers(words, [x[k] + d for x in kept]) for k, d in ((0, 1), (1, -1)))
        return [Notice(label, i - 1, j, errors, max(0.0, 1 - errors / (b - a))) for (a, b, errors, label), i, j in zip(kept, first, last)]


@lru_cache(maxsize=1)
def scanner() -> Scanner:
    return Scanner(NOTICES)


def phrase_places(words: str) -> list[tuple[int, str]]:
    """The first word's number and the label of every place where a phrase's words stand."""
    places, labels = [], []
    for phrase, label in PHRASES.items():
        at = words.find(f" {phrase} ")
        while at >= 0:
            places.append(at)
            labels.append(label)
            at = words.find(f" {phrase} ", at + 1)
    return list(zip(word_numbers(words, places), labels))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every whole text (null: empty).

    Returns ``doc_id, n_words, n_base`` (places of exact phrases), ``first_word, last_word`` (the
    first and last of these, null without one), ``base_labels``, ``labels`` (with those of notices
    found with errors), ``score`` (how closely the best one matches, 0 to 1) and ``notices``. Repeated
    rows and rows without an id are scanned each on their own; no rows give no rows.
    """
    notice = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("errors", pa.int32()), ("likeness", pa.float64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("notices", pa.list_(notice))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text"):
                words = normal_words(text.as_py())
                base, found = phrase_places(words), scanner().find(words)
                places, labels = [p for p, _ in base], {label for _, label in base}
                score = 1.0 if base else max((n.likeness for n in found), default=0.0)
                out.append((words.count(" ") - 1, len(base), min(places, default=None), max(places, default=None), ",".join(sorted(labels)),
                            ",".join(sorted(labels | {n.label for n in found})), score, [n._asdict() for n in found]))
            columns = list(zip(*out)) or [()] * 8
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema)

    return documents_frame(docs).mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
              "score double, notices array<struct<label string, first_word long, end_word long, errors int, likeness double>>")
