"""Exact k-means over integer vectors by the Shallot search.

Every vector carries an upper bound on the distance to its centroid, a lower bound on the distance
to all others, and the number of its second-nearest centroid. In most cases the bounds prove that
nothing has changed. Otherwise the search starts from the closer of the two remembered centroids and
tries that one's neighbours, nearest first. Only a ball around it can hold a better one, and the ball
shrinks whenever a closer second is found. Distances are compared as whole numbers, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components count in steps of 1 / SCALE.
SCALE = 256
#: Largest component after scaling; squared distances of 64 components then fit into 64 bits.
LARGEST = 1 << 27
_STATE = "id long, vector array<int>, cluster int, second int, upper double, lower double, distance long"


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, k: int = 40, rounds: int = 5, seed: str = "2"
) -> DataFrame:
    """Cluster the vectors around ``k`` centroids; returns one row per vector.

    Vectors of another length, and those with a null, NaN or infinite component, are left out. The
    others are scaled by 256 and rounded down. The first centroids are the vectors with the smallest
    SHA-256 of ``seed:id``; a row without an id is clustered but never starts one. Each round assigns
    every vector to the nearest centroid (of equally near ones the smaller number) and moves the
    centroids to the mean of their vectors, rounded down. An empty cluster keeps its centroid.

    Columns: the id, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` (distances
    added up over the cluster and over all) and ``centroid``. Repeated rows count as often as they
    occur. With fewer vectors than ``k`` there are fewer clusters; an empty table gives an empty
    result. A component beyond half a million is an error, as its distances would overflow.
    """
    vector = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where((F.size(vector_col) == size) & F.coalesce(finite, F.lit(False)))
    kept = kept.select(F.col(id_col).cast("long").alias("id"), vector.alias("wide")).select(
        "id",
        F.when(F.exists("wide", lambda x: F.abs(x) > LARGEST), F.raise_error(F.lit("a vector component is too large to measure distances")))
        .otherwise(F.col("wide").cast("array<int>")).alias("vector"),
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = kept.where("id IS NOT NULL").orderBy(order, "vector").limit(k).select("vector").collect()
    centres = np.array([r["vector"] for r in first], np.int64).reshape(-1, size)
    state = kept.select(
        "id", "vector", F.lit(0).alias("cluster"), F.lit(min(1, len(centres) - 1)).alias("second"),
        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"), F.lit(0).cast("long").alias("distance"),
    )
    if not len(centres):
        return state.where("false").select(
            F.col("id").alias(id_col), "cluster", "distance", F.col("distance").alias("cluster_inertia"), F.col("distance").alias("inertia"),
            F.col("vector").cast("array<long>").alias("centroid"),
        )
    moved = np.zeros(len(centres))
    for _ in range(rounds):
        state = _assigned(state, centres, moved).checkpoint()
        sums = state.groupBy("cluster").agg(F.count("*"), *[F.sum(F.get("vector", F.lit(i))) for i in range(size)]).collect()
        old = centres.copy()
        for cluster, n, *total in sums:
            centres[cluster] = [x // n for x in total]
        moved = np.sqrt(((centres - old) ** 2).sum(1))
    state = _assigned(state, centres, moved).select("id", "cluster", "distance").checkpoint()
    inertia = {r[0]: r[1] for r in state.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [(c, inertia.get(c, 0), sum(inertia.values()), x.tolist()) for c, x in enumerate(centres)]
    clusters = state.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return state.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def _assigned(state: DataFrame, centres: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Every vector with its nearest centroid and new bounds."""
    search = Search(centres.copy(), moved)
    return state.mapInArrow(search.batches, _STATE)


class Search:
    """The centroids with what they share over all vectors: gaps between them, nearest first."""

    def __init__(self, centres: np.ndarray, moved: np.ndarray):
        self.centres, self.moved = centres, moved
        gaps = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(2))
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, 1)
        # How far any centroid but c has moved at most.
        top = np.sort(moved)[::-1]
        self.others_moved = np.where(moved == top[0], top[min(1, len(top) - 1)] if (moved == top[0]).sum() == 1 else top[0], top[0])

    def batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = np.asarray(batch["vector"].flatten()).reshape(n, -1).astype(np.int64)
            found = self.nearest(x, *(np.array(batch[c]) for c in ("cluster", "second", "upper", "lower")))
            distance = self.squared(x, found[0])
            columns = [batch["id"], batch["vector"], *(pa.array(c) for c in found), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "cluster", "second", "upper", "lower", "distance"])

    def squared(self, x: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        away = x - self.centres[cluster]
        return np.einsum("ij,ij->i", away, away)

    def nearest(self, x, cluster, second, upper, lower):
        """Nearest and second-nearest centroid with bounds; ties go to the smaller number."""
        if len(self.centres) == 1:
            return cluster, second, upper, lower
        slack = 1e-6 * (1 + self.gaps.max())  # rounding of square roots never decides
        upper = upper + self.moved[cluster]
        lower = lower - self.others_moved[cluster]
        safe = np.maximum(lower, self.gaps[cluster, 1] / 2) - slack
        at = np.flatnonzero(upper >= safe)
        here = self.squared(x[at], cluster[at])
        upper[at] = np.sqrt(here)
        still = upper[at] >= safe[at]
        at, here = at[still], here[still]
        # The closer of the two remembered centroids is where the search starts.
        best, other = cluster[at], second[at]
        there = self.squared(x[at], other)
        swap = (there < here) | ((there == here) & (other < best))
        best, other = np.where(swap, other, best), np.where(swap, best, other)
        here, there = np.where(swap, there, here), np.where(swap, here, there)
        start, radius = best.copy(), np.sqrt(here)
        live = np.arange(len(at))
        for rank in range(1, len(self.centres)):
            live = live[self.gaps[start[live], rank] <= radius[live] + np.sqrt(there[live]) + slack]
            if not len(live):
                break
            tried = self.order[start[live], rank]
            new = (tried != best[live]) & (tried != other[live])
            who, tried = live[new], tried[new]
            d = self.squared(x[at[who]], tried)
            first = (d < here[who]) | ((d == here[who]) & (tried < best[who]))
            runner_up = ~first & (d < there[who])
            a, b = who[first], who[runner_up]
            other[a], there[a] = best[a], here[a]
            best[a], here[a] = tried[first], d[first]
            other[b], there[b] = tried[runner_up], d[runner_up]
        cluster, second = cluster.copy(), second.copy()
        cluster[at], second[at] = best, other
        upper[at], lower[at] = np.sqrt(here), np.sqrt(there)
        return cluster.astype(np.int32), second.astype(np.int32), upper, lower
