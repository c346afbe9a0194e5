"""Near-duplicate documents: MinHash candidates, links confirmed on full shingle sets.

Signatures are circulant: a first permutation (the shingle's hash) gives a place in a second,
stored one, and coordinate k looks k places further on. All coordinates of a shingle are therefore
one run of the stored permutation, and a signature is the smallest of its shingles' runs.

Documents with equal sets are folded into one before any comparing. In every band bucket, members
are compared with the bucket's hub, the one that collides most. Where that leaves several
components in a bucket, no pair between them may be lost: in small buckets all are compared, and
members of large ones (a passage that thousands of documents share) meet by their rarest shingles,
of which two similar sets always have one in common. No group is ever paired up whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.batches import documents_frame, text_slabs
from carepulse.llm.links import connected
from carepulse.llm.shingles import mixed, shingle_hashes

#: A pair at a similarity of 0.8 shares no band once in 300,000 times.
BANDS, ROWS = 32, 5
#: Length of the stored permutation, a power of two.
PLACES_BITS = 20
_SHINGLES_AT_ONCE = 16_384
#: In buckets of more members, those not linked yet meet by their rarest shingles.
SMALL_BUCKET = 64
#: Bits of a set's parity sketch, a power of two and a multiple of 64.
PARITY_BITS = 2_048


@lru_cache(maxsize=1)
def _permutation_runs() -> np.ndarray:
    order = np.random.default_rng(11).permutation(1 << PLACES_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(order, order[: BANDS * ROWS]), BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates of a set of 64-bit shingle hashes."""
    runs = _permutation_runs()
    places = (shingles >> np.uint64(64 - PLACES_BITS)).astype(np.int64)
    parts = [runs[places[k : k + _SHINGLES_AT_ONCE]].min(axis=0) for k in range(0, len(places), _SHINGLES_AT_ONCE)]
    return np.minimum.reduce(parts)


def band_hashes(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit hash per band; the band's number is part of it."""
    rows, key = coordinates.reshape(BANDS, ROWS).astype(np.uint64), np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        key = mixed(key) + rows[:, k]
    return mixed(key)


def parity(shingles: np.ndarray) -> np.ndarray:
    """A set's parity sketch: for each part of the hashes' range, whether the set has an odd number there.

    Two sets' sketches differ in no more bits than the sets do in shingles.
    """
    part = np.uint64(65 - PARITY_BITS.bit_length())
    return np.packbits(np.bincount((shingles >> part).astype(np.int64), minlength=PARITY_BITS) & 1).view(np.int64)


def can_be_near(percent: int) -> Column:
    """Whether the sketches and sizes ``a_parity, a_n`` and ``b_parity, b_n`` allow that two sets are similar enough."""
    differ = " + ".join(f"bit_count(a_parity[{k}] ^ b_parity[{k}])" for k in range(PARITY_BITS // 64))
    return F.expr(f"({100 + percent}) * ({differ}) <= ({100 - percent}) * (a_n + b_n)")


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, s1, s2`` (two hashes of the set), ``bands`` and ``parity`` of every whole text."""
    longs = pa.list_(pa.int64())
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("s1", pa.int64()), ("s2", pa.int64()), ("bands", longs), ("parity", longs)])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, text, offsets in text_slabs(batch.column("text"), 2 << 20):
                hashes, bounds = shingle_hashes(text, offsets, width)
                out = []
                for a, b in zip(bounds, bounds[1:]):
                    own = np.unique(hashes[a:b])
                    bands = band_hashes(signature(own)).view(np.int64) if len(own) else np.zeros(0, np.int64)
                    out.append((len(own), int(own.sum().view(np.int64)), int((own * own ^ own >> np.uint64(7)).sum().view(np.int64)), bands, parity(own)))
                n, s1, s2, bands, odd = zip(*out)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), pa.array(n), pa.array(s1), pa.array(s2), pa.array(bands, longs), pa.array(odd, longs)], schema=schema)

    return documents_frame(docs).mapInArrow(sign, "doc_id long, n_shingles long, s1 long, s2 long, bands array<long>, parity array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``shingles``, the distinct hashes of every whole text."""
    schema = pa.schema([("doc_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, text, offsets in text_slabs(batch.column("text"), 1 << 20):
                hashes, bounds = shingle_hashes(text, offsets, width)
                own = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, end - row), pa.array(own, schema[1].type)], schema=schema)

    return documents_frame(docs).mapInArrow(gather, "doc_id long, shingles array<long>")


def sketched(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that their sketches do not rule out. No similar pair is lost."""
    side = lambda k: signed.select(F.col("doc_id").alias(k), F.col("parity").alias(f"{k}_parity"), F.col("n_shingles").alias(f"{k}_n"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(can_be_near(percent)).select("a", "b")


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = shingle_sets(docs.join(asked, "doc_id", "left_semi"), width)
    one, two = sets.toDF("a", "left"), sets.toDF("b", "right")
    both = F.size(F.array_intersect("left", "right"))
    similar = 100 * both >= percent * (F.size("left") + F.size("right") - both)
    return pairs.join(two, "b").join(one, "a").where(similar).select("a", "b")


def holders_by_place(sets: DataFrame) -> np.ndarray:
    """How many of ``sets`` hold a shingle of each place, over ``1 << PLACES_BITS`` places of the hashes' range.

    Its length is fixed, whatever the input, so every task can have a copy. Tasks count before the shuffle.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(1 << PLACES_BITS, np.int64)
        for batch in batches:
            own = batch.column("shingles").flatten().to_numpy().view(np.uint64)
            np.add.at(holders, (own >> np.uint64(64 - PLACES_BITS)).astype(np.int64), 1)
        places = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(holders[places])], names=["place", "holders"])

    counted = sets.select("shingles").mapInArrow(count, "place long, holders long").groupBy("place").agg(F.sum("holders").alias("holders")).toArrow()
    holders = np.zeros(1 << PLACES_BITS, np.int64)
    holders[counted["place"].to_numpy()] = counted["holders"].to_numpy()
    return holders


def rarest(own: np.ndarray, holders: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of a set, rare ones first, and how many are left from each on.

    Two similar enough sets always share one of them. Shingles that no other set holds are left out.
    """
    held = holders[(own.view(np.uint64) >> np.uint64(64 - PLACES_BITS)).astype(np.int64)]
    order = np.lexsort((own, held))[: len(own) - (percent * len(own) + 99) // 100 + 1]
    order, left = order[held[order] > 1], (len(own) - np.arange(len(order)))[held[order] > 1]
    return own[order], left


def rare_shingle_pairs(members: DataFrame, docs: DataFrame, signed: DataFrame, folder: str, width: int, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of ``members`` in different groups that can be similar enough, all of them.

    ``members`` has ``doc_id``, ``group`` and ``asks``; one side of a pair asks. Shingles are ordered
    by the number of members that hold one of their place. Similar sets share one of their first few, so a
    shingle of many members brings documents together only where they have hardly anything else, and
    only where enough shingles are left behind it. Within a family of loose copies the parity sketches then rule out, without error, most pairs.
    """
    spark = docs.sparkSession
    shingle_sets(docs.join(members, "doc_id", "left_semi"), width).write.parquet(folder)
    sets = spark.read.parquet(folder)
    holders = holders_by_place(sets)
    kinds = pa.schema([("doc_id", pa.int64()), ("rare", pa.list_(pa.struct([("shingle", pa.int64()), ("left", pa.int64())])))])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chosen = [rarest(s.values.to_numpy(), holders, percent) for s in batch.column("shingles")]
            ends = np.cumsum([0, *(len(s) for s, _ in chosen)]).astype(np.int32)
            both = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*chosen)], fields=list(kinds[1].type.value_type))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, both, type=kinds[1].type)], schema=kinds)

    rare = sets.mapInArrow(choose, "doc_id long, rare array<struct<shingle: long, left: long>>")
    rare = rare.join(signed.select("doc_id", "parity", F.col("n_shingles").alias("n")), "doc_id").join(members, "doc_id")
    rare = rare.select("doc_id", "group", "asks", "parity", "n", F.inline("rare"))
    one = rare.where("asks").select("shingle", *(F.col(c).alias(f"a_{c}") for c in ("doc_id", "group", "parity", "n", "left")))
    two = rare.select("shingle", *(F.col(c).alias(f"b_{c}") for c in ("doc_id", "group", "parity", "n", "left", "asks")))
    # At the first shingle that two sets share, all others they share are still to come in both.
    enough = F.expr(f"{100 + percent} * least(a_left, b_left) >= {percent} * (a_n + b_n)")
    pairs = one.join(two, (one["shingle"] == two["shingle"]) & (F.col("a_group") != F.col("b_group"))
                     & (~F.col("b_asks") | (F.col("a_doc_id") < F.col("b_doc_id"))) & enough & can_be_near(percent))
    return pairs.select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b"))


def near_duplicates(docs: DataFrame, folder: str, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles overlap by ``percent`` of their
    union or more; ``component_id`` is the smallest ``doc_id`` reachable and ``kept`` marks it.
    Documents without words link with nothing. Rows that share a ``doc_id`` are one document, for
    which the smallest of their texts speaks; ``n_shingles`` is each row's own. Rows without an id
    stand alone, kept, with a null component. Other columns than ``doc_id`` and ``text`` are left out.
    Intermediate tables go below ``folder``.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select("doc_id", "text")
    signed = every = stored(signatures(docs, width), "signatures")
    if not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = stored(docs.where("doc_id is not null").groupBy("doc_id").agg(F.min("text").alias("text")), "documents")
        signed = stored(signatures(docs, width), "own_signatures")
    known = signed.where("doc_id is not null and n_shingles > 0")
    same = ["n_shingles", "s1", "s2"]
    classes = known.groupBy(*same).agg(F.min("doc_id").alias("head"))
    heads = known.join(classes, same).where("doc_id = head").select("doc_id", F.explode("bands").alias("band"))
    buckets = heads.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(heads.join(buckets, "band"), "members")
    weight = members.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    hubs = members.join(weight, "doc_id").groupBy("band").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("doc"))).alias("hub"))
    hubs = hubs.select("band", (-F.col("hub.doc")).alias("hub"))
    stars = stored(members.join(hubs, "band").where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct(), "stars")
    likely = stored(sketched(stars, known, percent), "likely")
    links = stored(confirmed(likely, docs, width, percent), "links")
    groups = connected(links, f"{folder}/groups")

    # What hubs left apart: members outside their hub's component.
    placed = members.join(groups, F.col("doc_id") == F.col("node"), "left").select("band", "members", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    main = placed.join(hubs, (placed["band"] == hubs["band"]) & (F.col("doc_id") == F.col("hub"))).select(placed["band"], F.col("group").alias("main"))
    placed = stored(placed.join(main, "band"), "placed")
    small = placed.where(F.col("members") <= SMALL_BUCKET)
    apart = small.where("group != main").select("band", F.col("doc_id").alias("a"), F.col("group").alias("ga"))
    others = small.select("band", F.col("doc_id").alias("b"), F.col("group").alias("gb"), (F.col("group") == F.col("main")).alias("in_main"))
    rest = apart.join(others, (apart["band"] == others["band"]) & (F.col("ga") != F.col("gb")) & (F.col("in_main") | (F.col("a") < F.col("b"))))
    # A bucket whose members are all linked to its hub has nothing left to compare.
    large = placed.where(F.col("members") > SMALL_BUCKET)
    loose = large.where(F.col("group") != F.col("main")).select("band").distinct()
    crowd = large.join(loose, "band", "left_semi").groupBy("doc_id", "group").agg(F.max(F.col("group") != F.col("main")).alias("asks"))
    rest = rest.select("a", "b").unionByName(rare_shingle_pairs(stored(crowd, "crowd"), docs, known, f"{folder}/crowd_sets", width, percent))
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    tested = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = stored(sketched(rest.join(tested, ["a", "b"], "left_anti"), known, percent), "rest")
    more = confirmed(rest, docs, width, percent)
    found = connected(links.unionByName(more), f"{folder}/components")

    members = known.join(classes, same).select("doc_id", "head").distinct()
    component = members.join(found, F.col("head") == F.col("node"), "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "head")).alias("component_id"))
    out = every.select("doc_id", "n_shingles").join(component, "doc_id", "left")
    own = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", own.alias("component_id"), (own.isNull() | (own == F.col("doc_id"))).alias("kept"))
