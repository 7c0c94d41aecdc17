"""Nearest vectors by inner product, through a hierarchical k-means tree.

The tree is fitted on a bounded sample (``FIT_ROWS`` rows) and every vector is
filed under one of its leaves. A query walks the tree best bin first: a priority
queue holds the branches seen so far, and the most promising one is opened next.
How many leaves a search visits is calibrated: for ``CALIBRATION_QUERIES`` queries
the exact neighbours are found among all rows, and visits are widened until the
wanted share of them would have been met; all queries then visit that many.

Neighbouring leaves share a shelf of about ``SHELF_ROWS`` vectors, and a crowded leaf
has several. Queries travel in packs, one for each shelf that any of them visits, and
are compared there with the vectors of the leaves they visit; a task holds a few packs
and shelves at a time. Of equal vectors only the k + 1 smallest ids can be among
anyone's k nearest, so only those are filed.

Defined results: vectors that are null, zero, of another length than most, or hold
null or non-finite components, and rows without an id, take no part; an id that
repeats counts once, with its smallest vector; ties go to the smaller id; fewer
than k candidates are all returned; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import stored

FIT_ROWS = 20_000
LEAF_SAMPLE = 40
BRANCHES = 8
CALIBRATION_QUERIES = 200
RECALL = 0.95
SHELF_ROWS = 8192
PACK_QUERIES = 1024


def centre_groups(rows: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Group numbers by a few rounds of k-means."""
    centres = rows[rng.choice(len(rows), count, replace=False)]
    for _ in range(8):
        near = np.argmin((centres ** 2).sum(1) - 2 * rows @ centres.T, axis=1)
        centres = np.stack([rows[near == c].mean(0) if (near == c).any() else centres[c] for c in range(count)])
    return near


class Tree:
    """Centres of a k-means hierarchy; children[n] is empty for a leaf."""

    def __init__(self, sample: np.ndarray):
        rng = np.random.default_rng(0)
        self.centres, self.children = [sample.mean(0) if len(sample) else np.zeros(0)], [[]]
        work = [(0, sample)]
        while work:
            node, rows = work.pop()
            if len(rows) <= LEAF_SAMPLE or (rows == rows[0]).all():
                continue
            near = centre_groups(rows, BRANCHES, rng)
            groups = [rows[near == c] for c in range(BRANCHES) if (near == c).any()]
            if len(groups) > 1:
                self.children[node] = list(range(len(self.centres), len(self.centres) + len(groups)))
                self.centres += [g.mean(0) for g in groups]
                self.children += [[] for _ in groups]
                work += zip(self.children[node], groups)
        self.centres = np.stack(self.centres)
        self.leaves = [n for n, below in enumerate(self.children) if not below]

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each vector is filed under: the nearest centre, level by level."""
        at = np.zeros(len(rows), np.int64)
        work = [(0, np.arange(len(rows)))]
        while work:
            node, members = work.pop()
            if len(members) and (below := self.children[node]):
                centres = self.centres[below]
                near = np.argmin((centres ** 2).sum(1) - 2 * rows[members] @ centres.T, axis=1)
                work += [(child, members[near == n]) for n, child in enumerate(below)]
            else:
                at[members] = node
        return at

    def visit(self, query: np.ndarray, most: int) -> list[int]:
        """Leaves in the order of a best-bin-first search, up to ``most`` of them."""
        scores, queue, found = -(self.centres @ query), [(0.0, 0)], []
        while queue and len(found) < most:
            node = heapq.heappop(queue)[1]
            if not self.children[node]:
                found.append(node)
            for child in self.children[node]:
                heapq.heappush(queue, (scores[child], child))
        return found


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int,
            visited: np.ndarray | None = None) -> pd.DataFrame:
    """(query_id, vec_id, score) of each query's k largest inner products, ties to the smaller id.

    ``visited`` says which rows each query is compared with, if not all.
    """
    out = []
    for at in range(0, len(queries), 256):
        scores = queries[at:at + 256] @ rows.T
        scores[query_ids[at:at + 256, None] == ids[None, :]] = -np.inf
        if visited is not None:
            scores[~visited[at:at + 256]] = -np.inf
        cut = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(scores), -np.inf)
        # A matrix product may round equal vectors differently, so close calls are scored again one by one.
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(cut), cut, 0)))
        q, v = np.nonzero((scores >= (cut - slack)[:, None]) & np.isfinite(scores))
        exact = (queries[at + q] * rows[v]).sum(axis=1)
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        first = np.searchsorted(q, q)
        top = np.arange(len(q)) - first < k
        out.append(pd.DataFrame({"query_id": query_ids[at + q[top]], "vec_id": ids[v[top]], "score": exact[top]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that take part."""
    v = F.col("vector")
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists(v, lambda x: x != 0))
    sizes = rows.groupBy(F.size(v).alias("size")).count().orderBy(F.desc("count"), "size").head()
    return rows.where(F.size(v) == (sizes["size"] if sizes else 0)).groupBy("id").agg(F.min(v).alias("vector"))


def search(vectors: DataFrame, is_query, k: int = 20, id: str = "vec_id", vector: str = "embedding", recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest other rows found for each row where ``is_query`` (a condition on ``id``) holds."""
    spark = vectors.sparkSession
    rows = stored(usable(vectors, id, vector), "vectors")
    alike = Window.partitionBy("vector").orderBy("id")
    candidates = rows.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).drop("copy")
    mixed = F.xxhash64("id")
    tree = Tree(matrix(rows.orderBy(mixed).limit(FIT_ROWS).toPandas()["vector"]))
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=shared.value.leaf_of(matrix(batch["vector"])))

    filed = stored(candidates.mapInPandas(file, "id long, vector array<double>, leaf long"), "filed-vectors")
    queries = rows.where(is_query(F.col("id")))
    trial = queries.orderBy(mixed).limit(CALIBRATION_QUERIES).toPandas()
    trial_ids, trial_rows = trial["id"].to_numpy(np.int64), matrix(trial["vector"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and len(trial_ids):
                found = nearest(trial_ids, trial_rows, batch["id"].to_numpy(), matrix(batch["vector"]), k)
                yield found.merge(batch[["id", "leaf"]], left_on="vec_id", right_on="id").drop(columns="id")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    truth = (filed.mapInPandas(compare, "query_id long, vec_id long, score double, leaf long")
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).toPandas())
    orders = {i: {leaf: n for n, leaf in enumerate(tree.visit(q, len(tree.leaves)))} for i, q in zip(trial_ids, trial_rows)}
    needed = np.sort([orders[q][leaf] + 1 for q, leaf in zip(truth["query_id"], truth["leaf"])])
    visits = int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1

    counts = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}  # at most one row per leaf
    held = np.array([counts.get(leaf, 0) for leaf in range(len(tree.centres))])
    split = held // SHELF_ROWS + 1
    # Leaves lie on shelves in the order of the tree; a crowded one begins a shelf and takes several.
    shelf, free, first = 0, SHELF_ROWS, np.zeros(len(held), np.int64)
    for leaf in tree.leaves:
        if held[leaf] > free:
            shelf, free = shelf + 1, SHELF_ROWS
        first[leaf] = shelf
        free -= held[leaf]
        if split[leaf] > 1:
            shelf, free = shelf + split[leaf], SHELF_ROWS

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[at:at + PACK_QUERIES] for b in batches for at in range(0, len(b), PACK_QUERIES)):
            asked = np.zeros((len(batch), len(held)), bool)
            vectors = matrix(batch["vector"])
            for n, query in enumerate(vectors):
                order = np.array(shared.value.visit(query, len(tree.leaves)))
                enough = np.searchsorted(np.cumsum(held[order]), k + 1) + 1  # on past the calibrated number while short of k candidates
                asked[n, order[:max(visits, enough)]] = True
            wanted = np.flatnonzero(asked.any(axis=0) & (held > 0))
            shelves = np.unique(np.concatenate([np.arange(first[leaf], first[leaf] + split[leaf]) for leaf in wanted]))
            for at in shelves:
                yield pd.DataFrame({"shelf": [at], "asked": [np.packbits(asked, axis=1).tobytes()],
                                    "query_ids": [batch["id"].to_numpy(np.int64).tobytes()], "queries": [vectors.tobytes()]})

    def put(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shelf": rows["shelf"][:1], "ids": rows["id"].to_numpy(np.int64).tobytes(),
                             "leaves": rows["leaf"].to_numpy(np.int64).tobytes(), "vectors": matrix(rows["vector"]).tobytes()})

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pack in batch.itertuples():
                query_ids, ids, leaves = (np.frombuffer(raw, np.int64) for raw in (pack.query_ids, pack.ids, pack.leaves))
                asked = np.unpackbits(np.frombuffer(pack.asked, np.uint8).reshape(len(query_ids), -1), axis=1).astype(bool)
                yield nearest(query_ids, np.frombuffer(pack.queries).reshape(len(query_ids), -1),
                              ids, np.frombuffer(pack.vectors).reshape(len(ids), -1), k, asked[:, leaves])

    places = spark.createDataFrame([(leaf, int(first[leaf]), int(split[leaf])) for leaf in tree.leaves], "leaf long, first long, split long")
    shelves = (filed.join(F.broadcast(places), "leaf").withColumn("shelf", F.col("first") + F.pmod(mixed, F.col("split")))
               .groupBy("shelf").applyInPandas(put, "shelf long, ids binary, leaves binary, vectors binary"))
    packs = queries.mapInPandas(route, "shelf long, asked binary, query_ids binary, queries binary")
    found = packs.join(shelves.hint("merge"), "shelf").mapInPandas(match, "query_id long, vec_id long, score double")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector of a folder's ``embeddings`` table."""
    return search(spark.read.parquet(f"{folder}/embeddings.parquet"), lambda id: id % 20 == 0)
