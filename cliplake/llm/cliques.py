"""Detect large clusters of similar vectors whose edges can be counted without pairwise comparison.

By the triangle inequality, two vectors that are each within half the threshold angle of the same centroid are linked.
All such vectors therefore form a clique, and the edges among them follow from its size. A bounded sample is used to
find the centroids of clusters that hold a significant fraction of all vectors. This is only an optimisation: any
cluster that the sample misses is compared pairwise.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from cliplake.llm.tasks import map_column
from cliplake.llm.vectors import to_unit_vectors

NO_CLIQUE = -1

# A centroid needs at least MIN_SAMPLED sampled vectors near it, so there are at most SAMPLE_SIZE / MIN_SAMPLED cliques.
SAMPLE_SIZE, MIN_SAMPLED = 2**11, 8

# Well above the rounding error of a cosine, so a clique never contains a pair that a direct comparison would reject.
_TOLERANCE = 1e-9


def sample_unit_vectors(vectors: DataFrame, num_vectors: int, width: int) -> np.ndarray:
    """Sample the vectors with the smallest 64-bit ``digest``, drop exact duplicates and normalise to unit length."""
    sampled = vectors.filter(
        (col("digest") / 2.0**64 + 0.5) * num_vectors <= SAMPLE_SIZE
    ).select("digest", "embedding")
    return to_unit_vectors(
        sampled.distinct().orderBy("digest").limit(SAMPLE_SIZE).toArrow()["embedding"],
        width,
    )


@dataclass(frozen=True)
class Cliques:
    """Unit-length clique centroids (``centres``) and the minimum cosine similarity required for membership."""

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def around_crowds(cls, unit_vectors: np.ndarray, threshold: float) -> "Cliques":
        """Pick centroids greedily: average the highest-degree vector and its neighbours, remove them, and repeat."""
        adjacency = unit_vectors @ unit_vectors.T > max(threshold, 0)
        centroids = []
        while (degrees := adjacency.sum(axis=1)).max(initial=0) >= MIN_SAMPLED:
            cluster = np.flatnonzero(adjacency[degrees.argmax()])
            vector_sum = unit_vectors[cluster].sum(axis=0)
            centroids.append(vector_sum / np.linalg.norm(vector_sum))
            adjacency[cluster] = adjacency[:, cluster] = False
        return cls(
            np.reshape(centroids, (-1, unit_vectors.shape[1])),
            math.sqrt((1 + threshold) / 2) + _TOLERANCE,
        )

    def _numbers(self, vectors: pa.Array) -> pa.Array:
        cosines = to_unit_vectors(vectors, self.centres.shape[1]) @ self.centres.T
        return pa.array(
            np.where(
                cosines.max(axis=1) >= self.min_cosine,
                cosines.argmax(axis=1),
                NO_CLIQUE,
            ),
            pa.int32(),
        )

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add a ``clique`` column: the index of the nearest centroid, or ``NO_CLIQUE`` if none is similar enough."""
        if not len(self.centres):
            return vectors.withColumn("clique", lit(NO_CLIQUE))
        return vectors.withColumn(
            "clique",
            map_column(vectors.sparkSession, self._numbers, col("embedding"), "int"),
        )


def build_clique_edges(points: DataFrame) -> DataFrame:
    """Return one row per ``point`` in a clique.

    ``root`` is the clique's smallest point, and ``links`` is the sum of ``copies`` over its other points.
    """
    members = points.filter(col("clique") != NO_CLIQUE)
    clique_stats = members.groupBy("clique").agg(
        F.min("point").alias("root"), F.sum("copies").alias("vectors")
    )
    return members.join(broadcast(clique_stats), "clique").selectExpr(
        "point", "root", "vectors - copies AS links"
    )
