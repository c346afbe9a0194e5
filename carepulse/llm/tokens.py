"""Token ids of whole texts, each distinct word tokenised once per Python worker.

Most running text repeats its words, so a text is cut where no token can cross and every
distinct piece is encoded once. The cuts are a single space or line end between two other
characters, and a full stop, comma and the like after an ASCII letter. Tokenizers whose
pre-tokenizer splits at white space and punctuation give the same ids as for the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from carepulse.llm.batches import ragged_take, worker_object

#: Words whose ids a worker keeps; when full, it starts anew.
CACHED_WORDS = 700_000
RUN_WORDS = 500

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?")] = True
_UPPER = bytes(range(65, 91))
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32
_GAP = np.zeros(256, bool)
_GAP[list(b" \n")] = True
# Lead bytes of characters that include Unicode's own spaces; no cut next to those.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def word_starts(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ascending positions where a piece starts; every document's start is one of them."""
    n = len(text)
    cut = np.zeros(n + 1, bool)
    if n > 2:
        solid = text > 32
        lead = _MAYBE_SPACE[text]
        after = solid & ~lead
        before = solid.copy()
        high = text >= 0x80
        before[1:] &= ~(high[1:] & lead[:-1])
        before[2:] &= ~(high[2:] & lead[:-2])
        cut[1 : n - 1] = _GAP[text[1:-1]] & before[:-2] & after[2:]
        cut[1:n] |= _MARK[text[1:]] & _LETTER[text[:-1]]
    cut[offsets[:-1]] = True
    cut[n] = False
    return np.flatnonzero(cut)


class WordEncoder:
    """Encodes slabs of texts with one tokenizer file, remembering words between calls."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str(_UPPER.decode()) == _UPPER.decode().lower()
        # How the ids of " one two" fall apart into words: by a first piece with a space, or a last with an end mark.
        vocabulary = self.tokenizer.get_vocab()
        self.ends = any(piece.endswith("</w>") for piece in vocabulary)
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self.edge[[k for piece, k in vocabulary.items() if (piece.endswith("</w>") if self.ends else piece.startswith("Ġ"))]] = True

    def learn(self, new: list[str]) -> None:
        """Encode words; those of a space and letters go in long runs, which costs less a word."""
        plain, other = [], []
        for w in new:
            (plain if w[0] == " " and w[1:].isalpha() else other).append(w)
        runs = [plain[k : k + RUN_WORDS] for k in range(0, len(plain), RUN_WORDS)]
        for run, encoding in zip(runs, self.tokenizer.encode_batch(["".join(run) for run in runs], add_special_tokens=False)):
            ids = np.array(encoding.ids, np.uint32)
            edges = np.flatnonzero(self.edge[ids])
            if len(edges) != len(run):
                other += run
                continue
            cuts = [0, *(edges + 1).tolist()] if self.ends else [*edges.tolist(), len(ids)]
            data = ids.tobytes()
            self.known.update(zip(run, [data[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:])]))
        for w, e in zip(other, self.tokenizer.encode_batch(other, add_special_tokens=False)):
            self.known[w] = np.array(e.ids, np.uint32).tobytes()

    def encode(self, text: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids (``uint32``) and each document's bounds in them; ``end_id`` ends every document."""
        starts = word_starts(text, offsets)
        ends = np.append(starts, len(text)).astype(np.int64)
        if self.lowers:
            text = _LOWERED[text]
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(text)).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) + len(distinct) > CACHED_WORDS:
            self.known.clear()
        known = self.known
        if new := [w for w in distinct if w not in known]:
            self.learn(new)
        codes = [known[w] for w in distinct]
        codes.append(np.uint32(end_id).tobytes())
        size = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        values = np.frombuffer(b"".join(codes), np.uint32)
        # Each document's words, then the end id, which is the last code.
        first = np.searchsorted(starts, offsets)
        first[1:][offsets[1:] >= len(text)] = len(starts)
        word = np.insert(words.indices.to_numpy().astype(np.int64), first[1:], len(distinct))
        bounds = first + np.arange(len(first))
        lengths = size[word]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return ragged_take(values, (np.cumsum(size) - size)[word], lengths), total[bounds]


def encoder(path: str) -> WordEncoder:
    """This worker's encoder of a tokenizer file."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return worker_object(path, lambda: WordEncoder(path))
