"""N-best segmentations of texts into the pieces of a SentencePiece model, and decoding.

A text is a lattice of pieces. Forward Viterbi scores say how well each place can be reached from
the start, so a search from the end that orders its partial paths by their own score plus that
of the best way to reach them is A-star with an exact heuristic: it completes paths best first.

No piece reaches over the start of a word, so the lattice is a chain of words. Each distinct word
is searched once. A text's n best paths differ from the best one only in the n - 1 words whose
second choice costs least; those words' own n best paths are the arcs of a second, small search.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.batches import documents_frame, ragged_take, text_slabs, worker_object

#: Words whose best path a worker keeps; when full, it starts anew.
CACHED_WORDS = 900_000
SPACE = "▁"
_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])

#: Arcs that end at each place: where each starts, its score, and what it stands for.
Arcs = list[list[tuple[int, float, object]]]


def forward_scores(arcs: Arcs) -> list[float]:
    """The best score with which each place is reached from the first."""
    best = [0.0]
    for ending in arcs[1:]:
        best.append(max([best[s] + score for s, score, _ in ending]))
    return best


def n_best(arcs: Arcs, n: int) -> list[tuple[float, list]]:
    """Up to ``n`` best paths through a lattice, best first, as ``(score, what its arcs stand for)``."""
    reach = forward_scores(arcs)
    heap, turn, found = [(-reach[-1], 0, len(arcs) - 1, 0.0, None)], 0, []
    while heap and len(found) < n:
        _, _, at, behind, path = heappop(heap)
        if not at:
            own, steps = behind, []
            while path:
                steps.append(path[0])
                path = path[1]
            found.append((own, steps))
            continue
        for start, score, what in arcs[at]:
            turn += 1
            heappush(heap, (-(reach[start] + score + behind), turn, start, score + behind, (what, path)))
    return found


class Segmenter:
    """The pieces of one model, and the best paths of words seen so far."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(k)[3:5], 16): k for k in every if model.is_byte(k)}
        plain = [k for k in every if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        self.pieces = {model.id_to_piece(k).replace(SPACE, " "): (model.get_score(k), k) for k in plain}
        self.longest = max(map(len, self.pieces))
        # Marks that no piece holds after a letter start a word of their own.
        joined = {b for piece in self.pieces for a, b in zip(piece, piece[1:]) if a.isalpha()}
        self.marks = np.zeros(256, bool)
        self.marks[[ord(mark) for mark in ".,;:!?" if mark not in joined]] = True
        #: A character without a piece is spelled in bytes, at a worse score than any piece.
        self.spelled = min(score for score, _ in self.pieces.values()) - 10.0
        shown = [b""] * len(every)
        for text, (_, k) in self.pieces.items():
            shown[k] = text.encode()
        for value, k in self.bytes.items():
            shown[k] = bytes([value])
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_size = np.array([len(s) for s in shown])
        self.known: dict[str, tuple[bytes, float, float]] = {}

    def lattice(self, word: str) -> Arcs:
        get, arcs = self.pieces.get, [[]]
        for end in range(1, len(word) + 1):
            ending = []
            for start in range(max(0, end - self.longest), end):
                if piece := get(word[start:end]):
                    ending.append((start, piece[0], (piece[1],)))
            if not ending or ending[-1][0] != end - 1:
                ending.append((end - 1, self.spelled, tuple(self.bytes[b] for b in word[end - 1].encode())))
            arcs.append(ending)
        return arcs

    def best(self, word: str) -> tuple[bytes, float, float]:
        """Ids and score of the best path, and how much the second best costs (infinite without one)."""
        paths = n_best(self.lattice(word), 2)
        ids = np.array([k for step in paths[0][1] for k in step], np.uint32).tobytes()
        return ids, paths[0][0], paths[0][0] - paths[1][0] if len(paths) > 1 else float("inf")

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ids, without the space that stands before every text."""
        starts = np.cumsum(self.shown_size) - self.shown_size
        return ragged_take(self.shown, starts[ids], self.shown_size[ids]).tobytes()[1:]


def segmenter(path: str) -> Segmenter:
    return worker_object(path, lambda: Segmenter(path))


class Segmentation(NamedTuple):
    """A path's score and its changes to the best path: first piece, end piece and new ids of each."""

    score: float
    changes: list[tuple[int, int, list[int]]]


def alternatives(model: Segmenter, words: list[str], gaps: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, score: float, n: int) -> list[Segmentation]:
    """The second to ``n``-th best segmentation of a text, given its words and their best paths."""
    open_ = np.sort(np.argpartition(gaps, n - 2)[: n - 1] if len(gaps) >= n else np.arange(len(gaps)))
    open_ = [int(k) for k in open_ if np.isfinite(gaps[k])]
    arcs: Arcs = [[]]
    for at, k in enumerate(open_):
        paths = n_best(model.lattice(words[k]), n)
        arcs.append([(at, own - paths[0][0], (k, turn, [i for step in path for i in step])) for turn, (own, path) in enumerate(paths)])
    out = []
    for less, path in n_best(arcs, n)[1:]:
        out.append(Segmentation(score + less, [(int(firsts[k]), int(firsts[k] + sizes[k]), ids) for k, turn, ids in path if turn]))
    return out


def segment(docs: DataFrame, model_file: str, n: int = 3) -> DataFrame:
    """The ``n`` best segmentations of every whole text (null: empty).

    Returns ``doc_id, score, n_pieces, ids`` (of the best, little-endian uint32), ``decoded`` (its
    text again) and ``others``, the next best ones with their scores, as changes to the best.
    """
    change = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("ids", pa.list_(pa.int64()))])
    other = pa.struct([("score", pa.float64()), ("changes", pa.list_(change))])
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("n_pieces", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string()), ("others", pa.list_(other))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = segmenter(model_file)
        for batch in batches:
            for row, end, text, offsets in text_slabs(batch.column("text"), 2 << 20):
                begins = (text == 32) & (np.append(0, text[:-1]) != 32) | (text == 10) | (np.append(0, text[:-1]) == 10)
                begins[1:] |= model.marks[text[1:]] & _LETTER[text[:-1]]
                begins[offsets[:-1]] = True
                starts = np.flatnonzero(begins)
                cuts = pa.py_buffer(np.append(starts, len(text)).astype(np.int64))
                coded = pa.LargeStringArray.from_buffers(len(starts), cuts, pa.py_buffer(text)).dictionary_encode()
                distinct = coded.dictionary.to_pylist()
                if len(model.known) + len(distinct) > CACHED_WORDS:
                    model.known.clear()
                known = model.known
                for w in distinct:
                    if w not in known:
                        known[w] = model.best(w)
                ids, scores, gaps = zip(*(known[w] for w in distinct))
                size, scores, gaps = np.fromiter(map(len, ids), np.int64, len(ids)) // 4, np.array(scores), np.array(gaps)
                used, bounds = coded.indices.to_numpy(), np.searchsorted(starts, offsets)
                flat = ragged_take(np.frombuffer(b"".join(ids), np.uint32), (np.cumsum(size) - size)[used], size[used])
                ends, out = np.append(0, np.cumsum(size[used])), []
                for a, b in zip(bounds, bounds[1:]):
                    own, first = used[a:b], ends[a : b + 1]
                    best, score = flat[first[0] : first[-1]], float(scores[own].sum())
                    others = alternatives(model, _Named(distinct, own), gaps[own], first[:-1] - first[0], size[own], score, n) if n > 1 else []
                    out.append((score, len(best), best.tobytes(), model.decode(best).decode(), [{"score": o.score, "changes": [dict(zip(("first", "end", "ids"), c)) for c in o.changes]} for o in others]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), *(pa.array(c, f.type) for c, f in zip(zip(*out), list(schema)[1:]))], schema=schema)

    spaced = documents_frame(docs).withColumn("text", F.concat(F.lit(" "), "text"))
    return spaced.mapInArrow(run, "doc_id long, score double, n_pieces long, ids binary, decoded string, "
                                  "others array<struct<score double, changes array<struct<first long, end long, ids array<long>>>>>")


class _Named:
    """The words of a text, by their place in it."""

    def __init__(self, distinct: list[str], used: np.ndarray):
        self.distinct, self.used = distinct, used

    def __getitem__(self, k: int) -> str:
        return self.distinct[self.used[k]]
