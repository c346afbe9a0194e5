"""Operators on documents against brute force, over odd rows, and over no rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carepulse.llm import fingerprints, licenses, line_dedup, near_dedup, packing, segmentation, suffix_dedup, token_archive, toxicity
from tests.llm.conftest import LONG

WORDS, BYTES, PIECES = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"


def ids_of(path: str, text: str | None) -> np.ndarray:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_archive_returns_every_id_in_order(spark, odd, rows, vocabulary, folder):
    token_archive.write_archive(odd, folder, f"{vocabulary}/{WORDS}", 2)
    got = sorted(token_archive.read_archive(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((d for d, _ in rows), key=lambda d: (d is not None, d))
    text, start = dict(rows), 0
    for r in got:
        ids = ids_of(f"{vocabulary}/{WORDS}", text[r.doc_id])
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    few = token_archive.read_archive(spark, folder, [4, 6]).collect()
    assert sorted(r.doc_id for r in few) == [4, 6] and {r.start for r in few} <= {r.start for r in got}


def test_packing_keeps_every_id_and_fills_sequences(odd, rows, vocabulary, folder):
    got = packing.pack_documents(odd, folder, f"{vocabulary}/{BYTES}", 2, 64).collect()
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length <= 256 and (r.piece == 0 or r.length == 64)
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    total = sum(len(ids_of(f"{vocabulary}/{BYTES}", t)) for _, t in rows)
    assert sum(r.length for r in got) == total
    assert len(sequences) <= -(-total // 64) + 1


def test_packing_in_many_groups_leaves_few_sequences_to_spare(spark, vocabulary, folder, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 400)
    docs = [(k, "one " * int(n)) for k, n in enumerate(np.random.default_rng(4).integers(1, 60, 2_000))]
    got = packing.pack_documents(spark.createDataFrame(docs, "doc_id long, text string"), folder, f"{vocabulary}/{BYTES}", 2, 64).collect()
    fill = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert sorted(r.doc_id for r in got if r.piece == 0) == list(range(2_000)) and max(fill.values()) <= 64
    assert len(fill) <= 1.01 * sum(fill.values()) / 64


def test_local_search_empties_a_sequence_that_best_fit_leaves():
    lengths = [6, 5, 5, 4, 4, 3, 3]
    bins = packing.local_search([[0], [1, 3], [2, 4], [5, 6]], lengths, 10)
    assert sorted(k for b in bins for k in b) == list(range(7))
    assert len([b for b in bins if b]) == 3


def test_shared_lines_stay_in_the_last_document_only(odd, rows, folder):
    got = {(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in line_dedup.dedup_lines(odd, folder).collect()}
    key = lambda line: line.strip(line_dedup.BLANKS).translate(str.maketrans(line_dedup.UPPER, line_dedup.LOWER))
    holders = defaultdict(set)
    for d, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(-1 if d is None else d)
    want = set()
    for d, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or d == max(holders[key(x)])]
        want.add((d, len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert got == want and sum(w[2] for w in want) == 5


def test_fingerprints_tell_equal_from_edited(odd, rows):
    got = fingerprints.fingerprint_edits(odd).collect()
    assert len(got) == len(rows)
    by = {r.doc_id: r for r in got}
    assert by[4].fingerprint == by[5].fingerprint != by[3].fingerprint
    assert by[5].near_next == 1.0 and all(0 <= r.near_edited <= 1 for r in got)
    long, after = dict(rows)[4], dict(rows)[3]
    edited = long[: len(long) - len(long) // 3] + after[: len(long) // 3]
    assert by[4].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert 0.5 < by[4].near_edited < 1
    one, two = (fingerprints.build_tree(t) for t in (b"a b.\nc d.\ne f.", b"a b.\nc x.\ne f."))
    assert fingerprints.edited_paragraphs(one, two) == [1]


def check_removed_strings(spark, docs: list[tuple], folder: str) -> None:
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), folder, 40).collect()}
    seen = set()
    for d, t in docs:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 39):
            gone[p : p + 40] |= data[p : p + 40] in seen
            seen.add(data[p : p + 40])
        assert bytes(got[d].kept) == bytes(b for b, g in zip(data, gone) if not g), d
        assert got[d].n_removed == gone.sum()


def test_repeated_strings_go_but_for_the_first(spark, rows, folder):
    check_removed_strings(spark, [(d, t) for k, (d, t) in enumerate(rows) if k < 14], folder)


def test_a_passage_in_many_surroundings_never_fills_one_group(spark, folder, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SNIPPETS_AT_ONCE", 20)
    rng = np.random.default_rng(3)
    around = lambda: "".join(rng.choice(list("abcdé "), 60))
    check_removed_strings(spark, [(k, around() + LONG[:150] + around()) for k in range(70)], folder)
    differing = spark.read.schema("anchor long, crowded boolean").parquet(f"{folder}/differing")
    assert differing.where("not crowded").groupBy("anchor").count().where("count > 20").isEmpty()
    assert not differing.where("crowded").isEmpty()


def test_a_cut_character_goes_whole_on_request(spark, folder):
    han = "".join(chr(0x4E00 + k) for k in range(20))  # three bytes each
    # The second text shares 38 bytes with the first: twelve characters and two bytes of another one.
    docs = [(0, han), (1, "é" + han[:12] + chr(ord(han[12]) + 1) + "x"), (2, None)]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    plain, whole = ({r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(rows, f"{folder}-{w}", 37, whole_characters=w).collect()} for w in (False, True))
    assert plain == {0: han.encode(), 1: "é".encode() + docs[1][1].encode()[-2:], 2: b""}
    assert whole == {0: han.encode(), 1: "éx".encode(), 2: b""}


def test_equal_rows_of_one_id_are_compared_by_the_same_text_in_every_run(spark, folder):
    words = " ".join(f"w{k}" for k in range(60))
    docs = [(1, words), (5, "other words that stand here alone"), (5, words), (5, None)]
    for turn in range(3):
        rows = spark.createDataFrame(docs[turn:] + docs[:turn], "doc_id long, text string").repartition(3)
        got = near_dedup.near_duplicates(rows, f"{folder}-{turn}", 4).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(1, 57, 1), (5, 0, 5), (5, 3, 5), (5, 57, 5)]


def test_repeated_ids_and_none_do_not_stop_string_removal(odd, rows, folder):
    got = suffix_dedup.remove_repeats(odd, folder, 40)
    assert got.count() == len(rows) and got.columns[:4] == ["doc_id", "text", "score", "keep"]


def test_segmentations_are_the_best_and_decode_to_the_text(odd, rows, vocabulary):
    got = segmentation.segment(odd, f"{vocabulary}/{PIECES}").collect()
    assert sorted(r.decoded for r in got) == sorted(t or "" for _, t in rows)
    model = segmentation.segmenter(f"{vocabulary}/{PIECES}")
    lattice = model.lattice(" thing é")

    def every(end: int) -> list[float]:
        return [0.0] if not end else [s + score for start, score, _ in lattice[end] for s in every(start)]

    assert np.allclose([s for s, _ in segmentation.n_best(lattice, 5)], sorted(every(len(lattice) - 1), reverse=True)[:5])
    assert all(o.score <= r.score for r in got for o in r.others)


def test_near_duplicates_equal_all_pairs(spark, folder):
    rng, base = np.random.default_rng(5), [f"w{k}" for k in range(120)]
    texts = [" ".join(w if rng.random() > 0.02 * (k % 6) else f"x{k}" for w in base) for k in range(80)]
    docs = [*enumerate([*texts, "", None, "one", "one", "one two three"]), (None, "one")]
    got = {r.doc_id: r for r in near_dedup.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), folder, 4).collect()}
    sets = {}
    for d, t in docs[:-1]:
        w = (t or "").split()
        sets[d] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {d: got[d].component_id for d in sets} == group
    assert {d: got[d].n_shingles for d in sets} == {d: len(s) for d, s in sets.items()}
    assert got[None].kept and got[None].component_id is None


def test_rare_shingles_find_every_similar_pair_between_groups(spark, folder):
    rng, passage = np.random.default_rng(3), [f"p{k}" for k in range(40)]
    texts = []
    for family in range(25):  # a passage that all share, and three loose copies of the rest
        own = [f"f{family}w{k}" for k in range(90)]
        texts += [" ".join(passage + [w if rng.random() > 0.02 else f"x{rng.integers(9)}" for w in own]) for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    members = docs.selectExpr("doc_id", "doc_id group", "doc_id % 3 > 0 asks")
    pairs = near_dedup.rare_shingle_pairs(members, docs, near_dedup.signatures(docs, 4), folder, 4, 80).collect()
    got = {(min(r.a, r.b), max(r.a, r.b)) for r in pairs}
    sets = [{tuple(w[k : k + 4]) for k in range(len(w) - 3)} for w in map(str.split, texts)]
    near = {(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(near) > 20 and near <= got and len(got) < 100


def test_parity_never_exceeds_the_difference():
    rng = np.random.default_rng(1)
    for n in (3, 200, 4_000):
        a, b = (set(rng.integers(0, 2**63, n).tolist()) for _ in range(2))
        bits = lambda s: np.bincount(np.array(list(s), np.uint64) >> np.uint64(53), minlength=2048) & 1
        assert (bits(a) != bits(b)).sum() <= len(a ^ b)


def test_licenses_exact_and_with_errors(spark, odd, rows):
    assert licenses.scan_licenses(odd).count() == len(rows)
    texts = ["Released under the MIT License.", "Released under th MIT Licence", "Licensed under CC BY-NC 4.0; under the mit-license", "a permit licensed to nobody", None]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].labels) == (5, 1, 1, "mit")
    assert (got[1].n_base, got[1].base_labels, got[1].labels) == (0, "", "mit") and 0 < got[1].score < 1
    assert (got[2].n_base, got[2].first_word, got[2].last_word, got[2].base_labels) == (2, 2, 7, "cc-by-nc,mit")
    assert (got[3].labels, got[3].score, got[4].n_words) == ("", 0.0, 0)


def test_a_license_with_more_errors_before_a_better_match_is_found():
    # Misspelled on purpose, made up for the test.
    text = "Licensed under teh GNU General Public Licence version 2. Licensed under the GNU General Public License version 3."
    found = licenses.scanner().find(licenses.normal_words(text))
    assert [(n.label, n.first_word, n.end_word) for n in found] == [("gpl-2", 0, 9), ("gpl-3", 9, 18)]


def test_a_text_that_repeats_notices_is_scanned_in_one_pass():
    times = 3_000
    words = licenses.normal_words("licensed under CC-BY-NC 4.0, all rights reserved " * times)
    found = licenses.scanner().find(words)
    assert [(n.label, n.first_word, n.end_word, n.errors) for n in found] == [
        x for k in range(times) for x in (("cc-by-nc", 10 * k, 10 * k + 7, 0), ("all-rights-reserved", 10 * k + 7, 10 * k + 10, 0))]
    assert licenses.phrase_places(words) == [(10 * k + 2, "cc-by-nc") for k in range(times)]


def test_toxicity_is_learned_from_long_texts_alone(spark):
    # An insult made up for the test, all over every second text.
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("aeioubdgklmnrst"), 5)) for _ in range(300)]
    texts = [" ".join(rng.choice(words + ["zorgwit"] * (30 * (k % 2)), 2_500)) for k in range(60)]
    assert min(map(len, texts)) > toxicity.TRAINING_CHARS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.fit(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")).where("doc_id < 40"))
    got = toxicity.score_toxicity(docs.where("doc_id >= 40"), model).collect()
    assert [r.score >= 0.7 for r in got] == [r.doc_id % 2 == 1 for r in got]


def test_toxicity_learns_words_and_keeps_others(spark, odd, rows):
    # Texts and insults made up for the test.
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("aeioubdgklmnrst"), 5)) for _ in range(300)]
    def text(bad: bool) -> str:
        own = list(rng.choice(words, 60))
        return " ".join([*own[:30], "zorgwit" + rng.choice(list("abc")), *own[30:]] if bad else own)
    label = np.arange(200) % 4 == 0
    model = toxicity.train([text(b) for b in label], label.astype(np.int64))
    held = [text(k % 2 == 0) for k in range(40)]
    got = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(held)), "doc_id long, text string"), model).collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 2 == 0) for r in got]) > 0.9
    scored = toxicity.score_toxicity(odd, model)
    assert scored.count() == len(rows) and scored.where("score is null or score < 0 or score > 1").isEmpty()
    assert not toxicity.train(["a"], np.array([1])).weights


@pytest.mark.parametrize("run", [
    lambda d, f, v: token_archive.write_archive(d, f, f"{v}/{WORDS}", 2) or token_archive.read_archive(d.sparkSession, f),
    lambda d, f, v: packing.pack_documents(d, f, f"{v}/{BYTES}", 2, 64),
    lambda d, f, v: line_dedup.dedup_lines(d, f),
    lambda d, f, v: fingerprints.fingerprint_edits(d),
    lambda d, f, v: suffix_dedup.remove_repeats(d, f),
    lambda d, f, v: segmentation.segment(d, f"{v}/{PIECES}"),
    lambda d, f, v: near_dedup.near_duplicates(d, f),
    lambda d, f, v: licenses.scan_licenses(d),
    lambda d, f, v: toxicity.score_toxicity(d, toxicity.fit(d, d.select("doc_id", F.lit(1).alias("toxic")))),
])
def test_no_rows_give_no_rows(nothing, folder, vocabulary, run):
    assert run(nothing, folder, vocabulary).collect() == []
