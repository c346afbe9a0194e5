"""Fill-in-the-middle examples against texts cut unit by unit."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from carepulse.llm import fill_in_middle as fim


def plain_example(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, text, "plain", len(units), None, None
    if h[3] % 100 < 20:
        return doc_id, f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return doc_id, f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


def test_examples_equal_plain_cuts_and_give_every_text_again(spark, rows, nothing):
    # Made-up texts that hold markers, or parts of them where a cut may fall.
    texts = rows + [(100 + k, t) for k, t in enumerate(["a <P> b", "<<S", "<M", "P>", "\n\r\n", "😀é" * 50] * 8)]
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in texts], "doc_id long, text string, n int, form string").repartition(3)
    made = fim.fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "output", "form", "n", "prefix_chars", "middle_chars"]
    got = made.withColumn("again", fim.restored(F.col("output"), F.col("form"))).collect()
    assert Counter((r.doc_id, r.output, r.form, r.n, r.prefix_chars, r.middle_chars) for r in got) == Counter(plain_example(d, t) for d, t in texts)
    assert all(r.again == r.text for r in got) and {r.form for r in got} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(nothing).count() == 0


def test_rank_index_is_exact_where_one_line_does_not_fit():
    rng = np.random.default_rng(5)
    parts = [np.zeros(1, np.int64), np.cumsum(rng.integers(1, 9, 5_000)), np.cumsum(rng.pareto(0.7, 20_000).astype(np.int64) + 1), np.arange(7)]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    index = fim.RankIndex(np.concatenate(parts), bounds)
    for k, part in enumerate(parts):
        assert (index.values_at(np.full(len(part), k), np.arange(len(part))) == part).all()
    assert len(parts) < len(index.starts) < 20_000
