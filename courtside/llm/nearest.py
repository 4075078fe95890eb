"""Nearest vectors by multi-index hashing of learned binary codes.

Vectors get 64-bit codes: the signs of their principal components after a
rotation that loses least by taking signs (iterative quantization). Codes are
cut into substrings with a table each. If two codes differ in at most r bits,
some substring differs in at most r divided by their number, so looking up the
near values of every substring finds all codes within r. Those are ranked by
the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEAREST = 20
QUERY_STEP = 20
SUBSTRINGS = 4
#: Vectors from which codes and radius are learned.
SAMPLE = 4096
#: Part of a sampled vector's nearest that the radius has to reach.
REACHED = 0.98
ROTATIONS = 30
#: Vectors with tables of their own, and queries that search them together.
BLOCK = 10_000
QUERY_BLOCK = 200_000
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Codes:
    """From vectors to codes, and the radius in which to search."""

    mean: np.ndarray
    turn: np.ndarray
    radius: int

    @classmethod
    def fit(cls, sample: np.ndarray) -> Codes:
        mean = sample.mean(axis=0)
        centred = sample - mean
        axes = np.linalg.svd(centred, full_matrices=False)[2][:64].T
        flat = centred @ axes
        turn = np.linalg.qr(np.random.default_rng(0).normal(size=(flat.shape[1],) * 2))[0]
        for _ in range(ROTATIONS):
            left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
            turn = (left @ right).T
        codes = cls(mean, axes @ turn, 0)
        bits, asked = codes.of(sample), np.arange(min(len(sample), 256))
        scores = sample[asked] @ sample.T
        scores[asked, asked] = -np.inf
        near = np.argsort(-scores, axis=1)[:, : max(1, min(NEAREST // 2, len(sample) - 1))]
        codes.radius = int(np.quantile(np.bitwise_count(bits[asked][:, None] ^ bits[near]), REACHED, method="higher"))
        return codes

    def of(self, vectors: np.ndarray) -> np.ndarray:
        bits = np.zeros((len(vectors), 64), np.uint8)
        bits[:, : self.turn.shape[1]] = (vectors - self.mean) @ self.turn > 0
        return np.packbits(bits, axis=1).view(np.uint64).ravel()


class Tables:
    """A block of vectors, with a table from value to members for each substring of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: Codes) -> None:
        self.ids, self.vectors, self.codes = ids, vectors, codes
        self.bits = codes.of(vectors)
        self.tables = [np.unique(part, return_inverse=True) for part in self._parts(self.bits)]

    @staticmethod
    def _parts(bits: np.ndarray) -> list[np.ndarray]:
        return list(bits.view(np.uint16).reshape(-1, SUBSTRINGS).T)

    def within_radius(self, bits: np.ndarray) -> Iterator[np.ndarray]:
        """For each code the members of the block within the radius."""
        parts = self._parts(bits)
        for i, code in enumerate(bits):
            maybe = np.zeros(len(self.bits), bool)
            for part, (values, members) in zip(parts, self.tables, strict=True):
                maybe |= (np.bitwise_count(values ^ part[i]) <= self.codes.radius // SUBSTRINGS)[members]
            found = np.flatnonzero(maybe)
            yield found[np.bitwise_count(self.bits[found] ^ code) <= self.codes.radius]

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, count: int) -> pd.DataFrame:
        """The ``count`` best members for each query but itself; all are compared where the radius holds fewer."""
        parts = []
        for query, vector, found in zip(ids, vectors, self.within_radius(self.codes.of(vectors)), strict=True):
            if len(found) <= count:
                found = np.arange(len(self.ids))
            found = found[self.ids[found] != query]
            # Summed row by row, so that equal vectors have equal scores.
            scores = (self.vectors[found] * vector).sum(axis=1)
            best = np.lexsort((self.ids[found], -scores))[:count] if len(found) <= 4 * count else self._best(found, scores, count)
            parts.append(pd.DataFrame({"query_id": query, "vec_id": self.ids[found[best]], "score": scores[best]}))
        return pd.concat(parts)

    def _best(self, found: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        least = np.partition(scores, -count)[-count]
        some = np.flatnonzero(scores >= least)
        return some[np.lexsort((self.ids[found[some]], -scores[some]))[:count]]


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without vectors that are null, zero, or hold a null or non-finite number."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(finite & F.exists("embedding", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``count`` nearest of ``vectors`` by inner product.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. A query
    is not its own neighbour. Ties go to the smaller ``vec_id``. Null, zero and
    non-finite vectors and those of another length than most take no part, nor
    do rows without ``vec_id``; of rows that share one, one counts. With fewer vectors than asked for, all are
    returned; empty tables give no rows. The search is approximate, with a
    radius learned to reach nearly all neighbours.
    """
    rows, asked = (usable(t).where("vec_id IS NOT NULL").dropDuplicates(["vec_id"]) for t in (vectors, queries))
    sample = [r["embedding"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()]
    if not sample:
        return rows.selectExpr("vec_id query_id", "1 rank", "vec_id", "0D score").limit(0)
    size = int(np.bincount([len(v) for v in sample]).argmax())
    codes = rows.sparkSession.sparkContext.broadcast(Codes.fit(np.array([v for v in sample if len(v) == size], np.float64)))
    same = F.size("embedding") == size
    blocks, query_blocks = 1 + rows.count() // BLOCK, 1 + asked.count() // QUERY_BLOCK

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Each row in one of ``parts``, and there once for every part of the other table."""
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return table.where(same).withColumns({own: part, other: F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))})

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if block.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, vectors = block["vec_id"].to_numpy(), np.stack(block["embedding"].to_numpy()).astype(np.float64)
        tables = Tables(ids, vectors, codes.value)
        return tables.nearest(queries["vec_id"].to_numpy(), np.stack(queries["embedding"].to_numpy()).astype(np.float64), count)

    left = dealt(rows, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
    right = dealt(asked, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block")
    found = left.cogroup(right).applyInPandas(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
