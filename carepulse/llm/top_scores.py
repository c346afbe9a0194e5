"""Exact top-k inner products by the bounds that reading sorted lists from their ends gives.

Every dimension is a list of candidates sorted by component. A query reads the lists with positive
weight from the top and those with negative weight from the bottom, all to the same depth. What a
candidate has shown so far gives a lower and an upper bound of its score; what it has not is
bounded by the list's ends. A query is done when no candidate outside can still qualify. The lists are
not read entry by entry: bounds of a block of queries are matrix products over all components,
clipped at the depth, and queries still open at the full depth get the plain product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 1_024, 8_192
#: Shares of every list that are read before the bounds are looked at again.
DEPTHS = (0.25, 0.6)


def quantized(vector: Column, steps: int) -> Column:
    """``floor(steps * x)`` of each component; null for vectors with null or non-finite components."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * steps))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, whole)


def search_block(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Query and candidate numbers of all pairs that can be among a query's ``k`` highest scores.

    Holds every one of them, ties at the last place included.
    """
    n = len(vectors)
    if n <= k:
        return np.repeat(np.arange(len(queries)), n), np.tile(np.arange(n), len(queries))
    ordered = np.sort(vectors, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    open_, pairs = np.arange(len(queries)), []
    for depth in (*DEPTHS, 1.0):
        at = min(n, max(k, int(depth * n)))
        top, bottom = ordered[n - at], ordered[at - 1]
        u, d = up[open_], down[open_]
        # A component not read yet is at best where reading stands, at worst at the list's other end.
        most = u @ np.maximum(vectors, top).T + d @ np.minimum(vectors, bottom).T
        least = most if at == n else (u @ np.where(vectors >= top, vectors, ordered[0]).T + d @ np.where(vectors <= bottom, vectors, ordered[-1]).T)
        bar = np.partition(least, n - k, axis=1)[:, n - k]
        left = most >= bar[:, None]
        done = (left.sum(axis=1) <= 4 * k) | (at == n)
        q, c = np.nonzero(left[done])
        pairs.append((open_[done][q], c))
        open_ = open_[~done]
        if not len(open_):
            break
    return tuple(np.concatenate(x) for x in zip(*pairs))


def top_scores(vectors: DataFrame, is_query: Column, k: int, steps: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest integer inner products.

    ``vectors`` has ``vec_id`` and ``embedding``. Queries are the rows for which ``is_query`` holds,
    candidates all rows but the query's own; ties go to the smaller ``vec_id``. Null vectors and
    those with null or non-finite components take no part; vectors of another length than a query's
    are no candidates of it. Rows meet in blocks: every query block with every candidate block.
    """
    rows = vectors.select("vec_id", quantized(F.col("embedding"), steps).alias("v"), is_query.alias("asks"))
    rows = rows.where(F.col("v").isNotNull() & F.col("vec_id").isNotNull())
    count = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("asking")).first()
    blocks, query_blocks = -(-count["all"] // CANDIDATE_BLOCK) or 1, -(-count["asking"] // QUERY_BLOCK) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    candidates = rows.select("vec_id", "v", deal(blocks).alias("c"), each(query_blocks, "q"))
    queries = rows.where("asks").select("vec_id", "v", deal(query_blocks).alias("q"), each(blocks, "c"))

    def meet(asking: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        found = []
        for size, a in asking.groupby(asking["v"].map(len)):
            b = given[given["v"].map(len) == size]
            if not size or b.empty:
                continue
            x, y = np.stack(a["v"]), np.stack(b["v"])
            # Products are exact in the narrowest type that holds every sum.
            bound = size * (abs(x).max() + 1.0) * (abs(y).max() + 1.0)
            kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else object
            q, c = search_block(x.astype(kind), y.astype(kind), k + 1)
            own, other = a["vec_id"].to_numpy()[q], b["vec_id"].to_numpy()[c]
            pair = own != other
            q, c = q[pair], c[pair]
            rows = pd.DataFrame({"query_id": own[pair], "vec_id": other[pair], "score": (x[q] * y[c]).sum(axis=1)})
            found.append(rows.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    near = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInPandas(meet, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
