"""k-means over whole-number vectors, exact in every round.

Each vector remembers its distances to all centroids from the round in which they were
last computed. Since then a centroid has moved by some total displacement; by the
triangle inequality its distance changed by no more than the length of that displacement.
Where these limits show that the nearest centroid is still the same, the vector is left
alone; all others are compared with every centroid again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.tables import written

SCALE = 1024
#: Larger components count as this one, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Limits are compared with this much room for rounding.
ROOM = 1e-9


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int) -> DataFrame:
    """``id`` and ``vector``, with each component as floor(1024 x), for vectors of exactly
    ``size`` finite components."""
    v = F.col(vector_col)
    fits = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(v, lambda x: F.greatest(F.least(F.floor(SCALE * x.cast("double")), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return vectors.where((F.size(v) == size) & fits).select(F.col(id_col).alias("id"), scaled.alias("vector"))


def first_centroids(rows: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors of the ``k`` ids with the smallest hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    found = rows.orderBy(order, "vector").limit(k).select("vector").collect()
    return np.array([r["vector"] for r in found], np.int64)


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return ((vectors - centroid) ** 2).sum(-1)


class Assignment:
    """Moves vectors to their nearest centroid; ``history`` has the centroids of every
    round so far, the present ones last."""

    def __init__(self, history: np.ndarray):
        self.history = history
        self.drift = np.sqrt(squared(history, history[-1]).astype(float))

    def nearest(self, vectors: np.ndarray, cluster: np.ndarray, seen: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Bring ``cluster``, ``seen`` (the round of the last comparison) and ``distances``
        (as of then) up to date, and return which vectors had to be compared again."""
        drift, rows = self.drift[seen], np.arange(len(vectors))
        own = np.maximum(cluster, 0)
        closest = distances - drift
        closest[rows, own] = np.inf
        farthest = distances[rows, own] + drift[rows, own]
        again = np.flatnonzero((cluster < 0) | (closest.min(1) <= farthest * (1 + ROOM) + ROOM))
        found = np.stack([squared(vectors[again], c) for c in self.history[-1]], 1)
        cluster[again], seen[again], distances[again] = found.argmin(1), len(self.history) - 1, np.sqrt(found)
        return again


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    numbers = lambda name: batch.column(name).to_numpy(zero_copy_only=False).copy()
    rows = lambda name: batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1).copy()
    return rows("vector").astype(np.int64), numbers("cluster"), numbers("seen"), rows("distances")


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def _one_round(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """The state after all vectors were assigned again. ``change`` has what that adds to
    the sum and the number of vectors of each cluster, in one row of every batch."""
    past = np.stack(history)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = Assignment(past)
        for batch in batches:
            if not len(batch):
                continue
            vectors, cluster, seen, distances = _arrays(batch)
            before = cluster.copy()
            step.nearest(vectors, cluster, seen, distances)
            moved = np.flatnonzero(cluster != before)
            parts = np.hstack([vectors[moved], np.ones((len(moved), 1), np.int64)])
            change = np.zeros((past.shape[1], parts.shape[1]), np.int64)
            np.add.at(change, cluster[moved], parts)
            left = before[moved] >= 0
            np.subtract.at(change, before[moved][left], parts[left])
            changes = pa.array([change.ravel()] + [None] * (len(batch) - 1), pa.list_(pa.int64()))
            columns = [batch.column("id"), batch.column("vector"), pa.array(cluster), pa.array(seen), _lists(distances), changes]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "cluster", "seen", "distances", "change"])

    names = "vector array<int>, cluster int, seen int, distances array<double>, change array<bigint>"
    return state.mapInArrow(assign, f"id {state.schema['id'].dataType.simpleString()}, {names}")


def k_means(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    seed: int = 3,
    size: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Clusters of all vectors with exactly ``size`` finite components, and the centroids.

    Returns ``id``, ``cluster`` and ``distance`` (squared, to the final centroid), and the
    centroids as rows of whole numbers. Components become floor(1024 x), at most 2**27
    either way. The first centroids are the vectors of the ``k`` ids with the smallest
    hashes; with fewer vectors there are fewer clusters, with none the result is empty.
    Equally near centroids go by the smaller number, and a cluster that loses all vectors
    keeps its centroid. Repeated rows count as often as they occur.

    Each round keeps its state on the executors until the next one is done. What a lost
    executor held is computed again from the table.
    """
    rows = whole_vectors(vectors, id_col, vector_col, size)
    history = [first_centroids(rows, k, seed)]
    k = len(history[0])
    if not k:
        return rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), history[0]
    state = rows.select("*", F.lit(-1).alias("cluster"), F.lit(0).alias("seen"), F.lit([0.0] * k).alias("distances"))
    totals = np.zeros((k, size + 1), np.int64)
    for _ in range(rounds):
        before, state = state, _one_round(state, history).persist()
        changes = state.select(F.posexplode("change")).groupBy("pos").agg(F.sum("col").alias("n"))
        for r in changes.collect():
            totals.flat[r["pos"]] += r["n"]
        before.unpersist()
        counts = totals[:, -1:]
        history.append(np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), history[-1]))
    final = history[-1]

    @F.arrow_udf("long")
    def distance(vectors: pa.Array, clusters: pa.Array) -> pa.Array:
        points = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.int64)
        return pa.array(squared(points, final[clusters.to_numpy()]))

    found = _one_round(state, history).select("id", "cluster", distance("vector", "cluster").alias("distance"))
    found = written(found, "clusters")
    state.unpersist()
    return found, final
