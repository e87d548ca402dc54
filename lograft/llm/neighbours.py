"""Nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lograft.llm.vectors import block_count, cosines, matrix, norms, usable
from lograft.session import stored

BITS, PARTS = 64, 8  # a code is eight substrings of one byte
NEAR_BYTES = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


@dataclass
class Codes:
    """A learned rotation; the signs of a rotated unit vector are its code."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, m: np.ndarray) -> np.ndarray:
        """One row of ``PARTS`` bytes per vector."""
        unit = m / norms(m)[:, None] - self.mean
        return np.packbits(unit @ self.rotation > 0, axis=1)


def learn_rotation(sample: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre, then turn the principal directions until signs lose least (iterative quantisation)."""
    unit = sample / norms(sample)[:, None]
    mean = unit.mean(axis=0)
    x = unit - mean
    dims = x.shape[1]
    _, _, vt = np.linalg.svd(x, full_matrices=True)
    rng = np.random.default_rng(0)
    wide = rng.standard_normal((dims, BITS)) if dims < BITS else vt[:BITS].T  # too few dimensions: random directions
    y = x @ wide
    turn = np.linalg.qr(rng.standard_normal((BITS, BITS)))[0]
    for _ in range(rounds):
        u, _, wt = np.linalg.svd(np.where(y @ turn > 0, 1.0, -1.0).T @ y)
        turn = (u @ wt).T
    return mean, wide @ turn


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hamming distances of matching rows of codes."""
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int16)


def within_radius(codes: np.ndarray, asked: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All (query, row) pairs whose codes differ in at most ``radius`` bits.

    Each substring has a table from its value to the rows that hold it.  Of
    two codes within the radius, at least one substring pair differs in no
    more than ``radius // PARTS`` bits, so probing those values in every table
    misses nothing.
    """
    found = np.zeros((len(asked), len(codes)), dtype=bool)
    for part in range(PARTS):
        rows_by_value = np.argsort(codes[:, part], kind="stable")
        ends = np.searchsorted(codes[rows_by_value, part], np.arange(257))
        for value in np.unique(codes[:, part]):
            probing = np.flatnonzero(NEAR_BYTES[asked[:, part], value] <= radius // PARTS)
            if len(probing):
                found[np.ix_(probing, rows_by_value[ends[value] : ends[int(value) + 1]])] = True
    q, r = np.nonzero(found)
    near = distances(asked[q], codes[r]) <= radius
    return q[near], r[near]


def _best(q: np.ndarray, r: np.ndarray, ids: np.ndarray, own: np.ndarray, m: np.ndarray, v: np.ndarray, k: int) -> pd.DataFrame:
    """Rerank candidate pairs by exact cosine and keep each query's ``k`` best."""
    other = ids[r] != own[q]
    q, r = q[other], r[other]
    nm, nv = norms(m), norms(v)
    score = np.concatenate([
        cosines(v[q[i : i + 65536]], m[r[i : i + 65536]], nv[q[i : i + 65536]], nm[r[i : i + 65536]]) for i in range(0, len(q), 65536)
    ] or [np.zeros(0)])
    order = np.lexsort((ids[r], -score, q))
    q, r, score = q[order], r[order], score[order]
    first = np.searchsorted(q, q)
    top = np.arange(len(q)) - first < k
    return pd.DataFrame({"query_id": own[q[top]], "vec_id": ids[r[top]], "score": score[top]})


def fit_codes(vectors: DataFrame, k: int, sample_rows: int = 4000, audited: int = 128, recall: float = 0.97) -> Codes | None:
    """Learn the rotation and the search radius; None for a table without usable vectors.

    The rotation comes from ``sample_rows`` vectors.  The radius comes from an
    audit: ``audited`` vectors are compared with the whole table by brute
    force, and the radius is the smallest that holds the share ``recall`` of
    their true ``k`` nearest.
    """
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    if picked.empty:
        return None
    sample = matrix(picked["embedding"])
    mean, rotation = learn_rotation(sample)
    model = Codes(mean, rotation, BITS)
    asked, own = sample[:audited], picked["vec_id"].to_numpy()[:audited]

    def truth(parts):
        for part in parts:
            m, ids = matrix(part["embedding"]), part["vec_id"].to_numpy()
            near = np.argpartition(-((asked / norms(asked)[:, None]) @ (m / norms(m)[:, None]).T), min(k, len(m) - 1), axis=1)[:, : k + 1]
            q, r = np.repeat(np.arange(len(asked)), near.shape[1]), near.ravel()
            out = _best(q, r, ids, own, m, asked, k)
            at = pd.Series(np.arange(len(ids)), index=ids)
            back = pd.Series(np.arange(len(own)), index=own)
            gap = distances(model.encode(m)[at[out["vec_id"]]], model.encode(asked)[back[out["query_id"]]])
            yield out.assign(distance=gap.astype(np.int32))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    gaps = (
        vectors.mapInPandas(truth, "query_id long, vec_id long, score double, distance int")
        .withColumn("n", F.row_number().over(best))
        .where(F.col("n") <= k)
        .toPandas()["distance"]
    )
    model.radius = int(np.quantile(gaps, recall, method="higher")) if len(gaps) else BITS
    return model


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shard_rows: int = 4096,
    query_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each query by cosine.

    The table is dealt into shards of about ``shard_rows`` rows and the queries
    into blocks, so a task holds one of each whatever the table's size.  A
    shard indexes its codes by substring, finds all rows within the learned
    Hamming radius and reranks them on the vectors themselves.  Queries left
    with fewer than ``k`` rows are searched again without a radius.

    Returns ``query_id, rank, vec_id, score``: nearest first, ties to the
    smaller id, never the query's own id.  ``score`` is the cosine in double
    precision.  Unusable vectors (NULL, zero, or with a NULL or non-finite
    part) take no part on either side, nor do NULL ids; an id that is repeated
    counts once, with its smallest vector; an empty table gives no rows.
    Vectors must have one length.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        rows = df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
        return rows.groupBy(F.col(id_col).cast("long").alias("vec_id")).agg(F.min(F.col(vector_col).cast("array<double>")).alias("embedding"))

    table, asked = stored(clean(vectors)), stored(clean(queries))
    schema = "query_id long, vec_id long, score double"
    model = fit_codes(table, k)
    if model is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shards, blocks = block_count(table, shard_rows), block_count(asked, query_rows)

    def search(asked: DataFrame, radius: int) -> DataFrame:
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        shard, block = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        rows = table.withColumn("shard", shard).withColumn("block", every(blocks))
        ask = asked.withColumn("block", block).withColumn("shard", every(shards))

        def one(rows: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
            if rows.empty or ask.empty:
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
            m, ids = matrix(rows["embedding"]), rows["vec_id"].to_numpy()
            codes, out = model.encode(m), []
            for at in range(0, len(ask), 256):  # bounded memory for the pairs
                v, own = matrix(ask["embedding"][at : at + 256]), ask["vec_id"].to_numpy()[at : at + 256]
                q, r = within_radius(codes, model.encode(v), radius)
                out.append(_best(q, r, ids, own, m, v, k))
            return pd.concat(out)

        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = rows.groupBy("shard", "block").cogroup(ask.groupBy("shard", "block")).applyInPandas(one, schema)
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    found = stored(search(asked, model.radius))
    full = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = asked.join(full, asked["vec_id"] == full["query_id"], "left_anti")
    kept = found.join(full, "query_id", "left_semi")
    if not short.isEmpty():
        kept = kept.unionByName(search(short, BITS))
    return kept.select("query_id", "rank", "vec_id", "score")
