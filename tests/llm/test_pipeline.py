"""The corpus pipeline over made-up documents, with columns named like those that its operators add."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

TAKEN = ["keep", "n", "row_key", "ranges", "score", "n_lines", "kept", "row", "cut", "others", "n_chars"]


def corpus(spark, folder: str) -> dict[int, str | None]:
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("aeioubdgklmnrst"), 6)) for _ in range(900)]
    # Every fourth text holds an insult, made up for the test.
    insult = lambda k: [] if k % 4 else ["zorgwit" + rng.choice(list("abc"))]
    texts = {k: " ".join([*rng.choice(words, 40), *insult(k), *rng.choice(words, 40)]) for k in range(200)}
    texts |= {201: texts[1], 202: texts[2] + " more", 203: None, 204: "", 205: texts[3][:200] + texts[5][-200:]}
    docs = spark.createDataFrame([(k, t) for k, t in texts.items()], "doc_id long, text string")
    docs.select("*", *(F.lit(7).alias(c) for c in TAKEN)).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return texts


def test_stages_keep_all_columns_and_their_decisions_count(spark, folder):
    texts = corpus(spark, folder)
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        made = stage(spark, docs, folder)
        assert made.columns == docs.columns
        made.write.parquet(f"{folder}/{number}")
        rows = spark.read.parquet(f"{folder}/{number}").collect()
        assert all([r[c] for c in TAKEN[:-1]] == [7] * 10 for r in rows)
        left[name] = {r.doc_id: r.text for r in rows}
        if name != "toxicity":  # which may take a clean document or two with so few labels
            docs = spark.read.parquet(f"{folder}/{number}")
    clean = {k for k in texts if k % 4 or k > 200}
    assert len(clean ^ set(left["toxicity"])) < 12
    assert set(left["line dedup"]) == set(texts)
    assert set(texts) - set(left["near dedup"]) == {201, 202}
    assert set(left["suffix dedup"]) == set(left["near dedup"]) and len(left["suffix dedup"][205]) < 220
    packed = corpus_pipeline.pack(spark, docs, folder).groupBy("doc_id").agg(F.min("start").alias("start")).collect()
    assert {r.doc_id: r.start for r in packed} == dict.fromkeys(left["suffix dedup"], 0)
