"""Turn documents into fill-in-the-middle examples, cut between words.

Cuts are drawn as ranks among a text's units, while text is cut at character offsets. A learned
index leads from one to the other: straight lines over all units' offsets, none further off than
a stated bound, predict where a unit starts, and what each line is off by is stored in one byte, so
the predicted place is corrected to the exact one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.batches import small_batches, text_slabs

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Share of documents, in percent, that are cut at all, and of those the share that begin with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
#: Characters that a line may be off by; the rest fits one byte.
BOUND = 127
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class RankIndex:
    """Piecewise linear index from the ranks to the values of rising sequences, exact by its residuals.

    ``values`` holds all sequences end to end; sequence k is ``values[bounds[k] : bounds[k + 1]]``, never
    empty. A sequence that one line fits has one segment; others are halved until lines fit.
    """

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.bounds = bounds
        self.residuals = np.zeros(len(values), np.int8)
        first, last, done = bounds[:-1], bounds[1:] - 1, []
        while len(first):
            count = last - first + 1
            begins = np.cumsum(count) - count
            step = np.arange(int(count.sum())) - np.repeat(begins, count)
            rise = (values[last] - values[first]) / np.maximum(count - 1, 1)
            line = np.repeat(values[first], count) + np.rint(step * np.repeat(rise, count)).astype(np.int64)
            at = step + np.repeat(first, count)
            off = values[at] - line
            fits = np.maximum.reduceat(np.abs(off), begins) <= BOUND
            held = np.repeat(fits, count)
            self.residuals[at[held]] = off[held]
            done.append((first[fits], values[first[fits]], rise[fits]))
            first, last = first[~fits], last[~fits]
            half = (first + last) // 2
            first, last = np.append(first, half + 1), np.append(half, last)
        starts, base, rise = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64),) * 3
        order = np.argsort(starts)
        self.starts, self.base, self.rise = starts[order], base[order], rise[order]

    def values_at(self, sequence: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The values with the given ranks (from 0) in the given sequences."""
        at = self.bounds[sequence] + rank
        k = np.searchsorted(self.starts, at, side="right") - 1
        return self.base[k] + np.rint((at - self.starts[k]) * self.rise[k]).astype(np.int64) + self.residuals[at]


def unit_offsets(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character offsets of all units of a slab's texts, each text's length behind them, and the texts' bounds.

    A unit is a run of letters A-Z and a-z, or any other single character.
    """
    starts_char = (text & 0xC0) != 0x80
    letter = _LETTER[text]
    starts_unit = starts_char.copy()
    starts_unit[1:] &= ~(letter[1:] & letter[:-1])
    inner = offsets[:-1][np.diff(offsets) > 0]
    starts_unit[inner] = True
    chars = np.concatenate([[0], np.cumsum(starts_char)])
    place = np.flatnonzero(starts_unit)
    of = np.searchsorted(offsets, place, side="right") - 1
    # One more value for each text, its length, goes behind its units.
    bounds = np.searchsorted(place, offsets) + np.arange(len(offsets))
    values = np.zeros(len(place) + len(offsets) - 1, np.int64)
    values[np.arange(len(place)) + of] = chars[place] - chars[offsets[of]]
    values[bounds[1:] - 1] = np.diff(chars[offsets])
    return values, bounds


def cut_texts(text: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text of a slab, and the characters before its first and second cut.

    ``draws`` has two numbers for each text; each picks one of all places between units, both ends included.
    """
    values, bounds = unit_offsets(text, offsets)
    index, n = RankIndex(values, bounds), np.diff(bounds) - 1
    ranks = np.sort(draws % (n + 1)[:, None], axis=1)
    own = np.arange(len(n))
    return n, index.values_at(own, ranks[:, 0]), index.values_at(own, ranks[:, 1])


def draw(doc_id: Column, seed: int, k: int) -> Column:
    """The k-th number (from 0, unsigned, 32 bits) drawn for a document; the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` with ``output``, ``form``, ``n`` (units), ``prefix_chars`` and ``middle_chars``.

    Form ``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, ``spm`` begins with the suffix, and ``plain`` is the
    text itself, with null lengths. Texts that are empty or hold a marker stay plain, so that
    ``restored`` gives every text again. Null texts count as empty. Cuts depend on ``seed`` and
    ``doc_id`` alone: repeated rows are cut alike, and rows without an id as if it were empty.
    Columns of ``docs`` with the names of new ones are replaced.
    """

    @F.pandas_udf("n long, first long, second long")
    def cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, one, two in batches:
            draws = np.stack([one.to_numpy(np.int64), two.to_numpy(np.int64)], axis=1)
            parts = [cut_texts(text, offsets, draws[a:b]) for a, b, text, offsets in text_slabs(pa.array(texts, pa.string()), 1 << 20)]
            n, first, second = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3
            yield pd.DataFrame({"n": n, "first": first, "second": second})

    new = ["output", "form", "n", "prefix_chars", "middle_chars"]
    docs = small_batches(docs).drop(*new).withColumn("text", F.coalesce("text", F.lit("")))
    text, doc_id = F.col("text"), F.col("doc_id")
    whole = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (draw(doc_id, seed, 2) % 100 >= CUT_PERCENT)
    form = F.when(whole, "plain").when(draw(doc_id, seed, 3) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    cut = docs.select("*", form.alias("form"), cuts("text", draw(doc_id, seed, 0), draw(doc_id, seed, 1)).alias("_cut"))
    first, second = F.col("_cut.first").cast("int"), F.col("_cut.second").cast("int")
    prefix, middle = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first)), F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, F.char_length(text)))
    output = F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(text)
    known = lambda c: F.when(F.col("form") != "plain", c)
    return cut.select(*docs.columns, output.alias("output"), "form", F.col("_cut.n").alias("n"),
                      known(F.col("_cut.first")).alias("prefix_chars"), known(F.col("_cut.second") - F.col("_cut.first")).alias("middle_chars"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    part = lambda k: F.element_at(F.split(output, "<[PSM]>"), k)
    return F.when(form == "psm", F.concat(part(2), part(4), part(3))).when(form == "spm", F.concat(part(3), part(4), part(2))).otherwise(output)
