"""Nearest vectors by inner product through multi-index hashing.

Learned rotations (iterative quantisation) turn a vector into a binary code, and near vectors into
codes that differ in few bits. The codes of a block of rows are cut into substrings, each with an
index from its value to the rows that hold it. If two codes differ in at most r bits, then at least one
pair of substrings differs in at most its share of r (the pigeonhole principle), so probing all
values within that share finds every code within r. What is found is ranked by the exact inner
product of the original vectors. Blocks hold a bounded number of rows; queries visit every block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUBSTRING = 16


class Codes(NamedTuple):
    """mean and rotation turn vectors into codes; radius is how far neighbours' codes lie apart."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        bits = (vectors - self.mean) @ self.rotation > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def _distance(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.int32)


def learn_codes(sample: np.ndarray, rotations: int = 2, rounds: int = 25, k: int = 20, recall: float = 0.97, seed: int = 5) -> Codes:
    """Learns ``rotations`` rotations on a sample, and the radius that holds the share ``recall``
    of the sample's own k nearest neighbours."""
    rng, mean = np.random.default_rng(seed), sample.mean(axis=0)
    centred, size = sample - mean, sample.shape[1]
    parts = []
    for _ in range(rotations):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(centred @ turn > 0, 1.0, -1.0).T @ centred)
            turn = (u @ v).T
        parts.append(turn)
    rotation = np.concatenate(parts, axis=1)
    spare = -rotation.shape[1] % SUBSTRING
    codes = Codes(mean, np.pad(rotation, ((0, 0), (0, spare))), 0)
    own, apart = codes.encode(sample), []
    for i in range(0, len(sample), max(1, len(sample) // 300)):
        near = sample @ sample[i]
        near[i] = -np.inf
        near = np.argsort(-near)[: min(k, len(sample) - 1)]
        apart.append(_distance(own[near], own[i]))
    return codes._replace(radius=int(np.quantile(np.concatenate(apart), recall)) if len(sample) > 1 else 0)


class Block:
    """Rows with one index per substring."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: Codes):
        self.ids, self.vectors, self.radius = ids, vectors, codes.radius
        self.codes = codes.encode(vectors)
        self.index = [np.unique(column, return_inverse=True) for column in self.codes.T]
        m = len(self.index)
        self.share = [(self.radius + 1 + j) // m - 1 for j in range(m)]  # these and m together are radius + 1

    def nearest(self, query: int, vector: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k best rows within the radius. Where it holds fewer than k
        others, it grows until it does."""
        found = np.zeros(len(self.ids), bool)
        for (values, row_value), part, share in zip(self.index, code, self.share):
            if share >= 0:
                found |= (np.bitwise_count(values ^ part) <= share)[row_value]
        rows = np.flatnonzero(found)
        rows = rows[_distance(self.codes[rows], code) <= self.radius]
        rows = rows[self.ids[rows] != query]
        if len(rows) < k:
            apart = np.where(self.ids == query, 1 << 20, _distance(self.codes, code))
            most = np.partition(apart, k - 1)[k - 1] if len(apart) >= k else 1 << 19
            rows = np.flatnonzero(apart <= min(most, 1 << 19))
        score = (self.vectors[rows] * vector).sum(axis=1)
        best = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows][best], score[best]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding as doubles, without vectors that are null, empty, zero or not finite."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)
    )


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, sample_rows: int = 8192, block_rows: int = 8192) -> DataFrame:
    """The k nearest rows of ``vectors`` to each of ``queries``: query_id, rank (from 1), vec_id, score.

    Both inputs have vec_id and embedding; other columns are ignored. Score is the inner product in
    double precision; ties go to the smaller vec_id. A row with the query's own id is no candidate.
    Vectors that are null, zero or hold a null or non-finite component take no part, nor do those
    of another length than the index was learned for. The codes are learned on the ``sample_rows``
    rows with the smallest hash of their id; every row is indexed. Ids repeated in ``vectors``
    count each; queries need distinct ids.
    """
    spark, vectors, queries = vectors.sparkSession, usable(vectors), usable(queries)
    result = "query_id long, vec_id long, score double"
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = [len(r["embedding"]) for r in sample]
    size = max(set(sizes), key=lambda x: (sizes.count(x), -x))
    codes = learn_codes(np.array([r["embedding"] for r in sample if len(r["embedding"]) == size]), k=k)
    vectors, queries = (x.where(F.size("embedding") == size) for x in (vectors, queries))
    blocks = -(-vectors.count() // block_rows)
    rows = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("asks"), "vec_id", "embedding")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("asks"), "vec_id", "embedding")

    def run(batches):
        at, held, block = None, [], None
        for batch in batches:
            number, asks, ids = (batch.column(i).to_numpy() for i in range(3))
            values = batch.column(3).flatten().to_numpy().reshape(-1, size)
            edges = np.flatnonzero(np.diff(2 * number.astype(np.int64) + asks)) + 1
            out = []
            for i, j in zip([0, *edges], [*edges, len(ids)]):
                if i == j:
                    continue
                if number[i] != at:
                    at, held, block = number[i], [], None
                if not asks[i]:
                    held.append((ids[i:j].copy(), values[i:j].copy()))
                elif held or block:
                    if held:
                        block, held = Block(*(np.concatenate(x) for x in zip(*held)), codes), []
                    for query, vector, code in zip(ids[i:j], values[i:j], codes.encode(values[i:j])):
                        near, score = block.nearest(query, vector, code, k)
                        out.append((np.full(len(near), query), near, score))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])

    found = rows.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInArrow(run, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
