"""Exact search for the highest inner products with M-trees.

Vectors are rounded to integers, so scores are exact. One more coordinate gives
all candidates the same length; a higher inner product is then a smaller
Euclidean distance, a metric that an M-tree can search.

Candidates and queries are dealt into blocks, and each pair of blocks is a task. It
builds an M-tree over its candidates: pages of routing vectors with covering radii
and distances to the parent. All queries of the block go down the tree together, each
into its nearest pages first, and a page is compared with all that reach it by one matrix
product. The triangle inequality on the stored parent distances rules out pages before any
distance is computed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PAGE, FANOUT, BLOCK_ROWS, QUERY_ROWS = 128, 16, 20_000, 4_000
_SLACK = 1e-6


@dataclass
class Page:
    """A node: its routing vector, covering radius and either rows or children."""

    center: np.ndarray
    radius: float
    rows: np.ndarray | None = None
    children: list[Page] = field(default_factory=list)
    radii: np.ndarray | None = None
    to_parent: np.ndarray | None = None


def build(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> Page:
    """Bulk-load a tree: each level deals the rows to their nearest routing vectors."""
    center = points[rows].mean(axis=0)
    radius = float(np.sqrt(((points[rows] - center) ** 2).sum(axis=1).max()))
    page = Page(center, radius)
    if len(rows) <= PAGE or radius < _SLACK:
        page.rows = rows
        return page
    pivots = points[rng.choice(rows, min(FANOUT, len(rows)), replace=False)]
    near = ((pivots**2).sum(axis=1) - 2 * points[rows] @ pivots.T).argmin(axis=1)
    groups = [rows[near == i] for i in range(len(pivots))]
    if max(map(len, groups)) == len(rows):
        groups = np.array_split(rows, FANOUT)
    page.children = [build(points, g, rng) for g in groups if len(g)]
    page.radii = np.array([c.radius for c in page.children])
    page.to_parent = np.array([np.sqrt(((c.center - center) ** 2).sum()) for c in page.children])
    return page


class Tree:
    """Search over the integer vectors of a block, for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)  # of equal vectors, those with the smallest ids come first
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)  # sums stay below 2**53
        norms = (self.vectors**2).sum(axis=1)
        self.reach = norms.max()
        self.root = build(np.column_stack([self.vectors, np.sqrt(self.reach - norms)]), np.arange(len(ids)), np.random.default_rng(1))

    def search(self, own_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best for each query, ties to the smaller id; its own id is left out.

        Places that no vector fills have the score minus infinity.
        """
        queries = queries.astype(np.float64)
        lengths = (queries**2).sum(axis=1)
        best, best_ids = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)

        def distances(some: np.ndarray, center: np.ndarray) -> np.ndarray:
            """From the queries, whose additional coordinate is 0, to ``center``."""
            return np.sqrt(((queries[some] - center[:-1]) ** 2).sum(axis=1) + center[-1] ** 2)

        def hopeful(some: np.ndarray, distance: np.ndarray, radius: np.ndarray | float) -> np.ndarray:
            """Whether a vector within ``radius`` of a center at ``distance`` may be among the best, with room for rounding errors."""
            sums = (lengths[some] + self.reach).reshape(-1, *[1] * (distance.ndim - 1))
            limit = (sums - np.maximum(distance - radius, 0) ** 2) / 2 + _SLACK * (sums + 1)
            return limit >= best[some, -1].reshape(sums.shape)

        def compare(rows: np.ndarray, some: np.ndarray) -> None:
            scores, ids = queries[some] @ self.vectors[rows].T, self.ids[rows]
            scores[own_ids[some, None] == ids] = -np.inf
            least, last_ids = best[some, -1:], best_ids[some, -1:]
            better = ((scores > least) | ((scores == least) & (ids < last_ids))).any(axis=1)
            some, scores = some[better], np.hstack([best[some[better]], scores[better]])
            ids = np.hstack([best_ids[some], np.broadcast_to(ids, (len(some), len(ids)))])
            order = np.lexsort((ids, -scores))[:, :k]
            best[some], best_ids[some] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

        def visit(page: Page, some: np.ndarray, distance: np.ndarray) -> None:
            """Each query looks into its nearest child first, so that its best scores rule out more of the others."""
            if page.rows is not None:
                for start in range(0, len(page.rows), PAGE):  # equal vectors may fill a page of any size
                    compare(page.rows[start : start + PAGE], some)
                return
            near = hopeful(some, np.abs(distance[:, None] - page.to_parent), page.radii)
            away = np.full(near.shape, np.inf)
            for i, child in enumerate(page.children):
                away[near[:, i], i] = distances(some[near[:, i]], child.center)
            first = away.argmin(axis=1)
            for nearest in (True, False):
                for i, child in enumerate(page.children):
                    rows = np.flatnonzero(near[:, i] & ((first == i) == nearest))
                    rows = rows[hopeful(some[rows], away[rows, i], child.radius)]
                    if len(rows):
                        visit(child, some[rows], away[rows, i])

        every = np.arange(len(queries))
        visit(self.root, every, distances(every, self.root.center))
        return best, best_ids


def _search(k: int):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        tree = Tree(rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()))
        own_ids = queries["vec_id"].to_numpy()
        scores, ids = tree.search(own_ids, np.stack(queries["vector"].to_numpy()), k)
        found = np.isfinite(scores)
        return pd.DataFrame({"query_id": own_ids.repeat(found.sum(axis=1)), "vec_id": ids[found], "score": scores[found].astype("int64")})

    return run


def integer_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id, vector``: each component times ``scale``, rounded down.

    Rows with a null id, a null or empty vector, or a component that is null or
    not finite are left out. Other columns are ignored.
    """
    values = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return values.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector")
    )


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the ``k`` best candidates of each query.

    Both sides hold ``vec_id`` and an integer ``vector``; only vectors of equal
    length are compared. A query's own id is not among its results. Equal scores
    rank by the smaller ``vec_id``. ``vec_id`` must be unique on each side.
    """
    blocks = -(-candidates.count() // BLOCK_ROWS) or 1
    groups = -(-queries.count() // QUERY_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    size = F.size("vector").alias("size")
    left = queries.select("vec_id", "vector", size, deal(groups).alias("group"), every(blocks).alias("block"))
    right = candidates.select("vec_id", "vector", size, deal(blocks).alias("block"), every(groups).alias("group"))
    keys = ["size", "block", "group"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_search(k), "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best neighbours of every vector whose id is divisible by 20, among all vectors."""
    vectors = integer_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors)
