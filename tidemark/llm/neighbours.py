"""Approximate nearest neighbours by robust-pruned graphs, one for each shard.

The vectors of a shard form a directed graph. Greedy searches for each vector
propose its neighbours; an edge stays only if no shorter one already leads that
way, relaxed by a factor so that some long edges remain. A query walks each
shard's graph with a beam of its best finds, and the nearest of all shards are
its result. All steps work on whole batches of vectors in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import new_output_dir
from tidemark.sinks.files import write_parquet

NONE = -1


def _distances(vectors: np.ndarray, of: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances from each row of ``of`` to the vectors that ``to`` lists for it; infinite for NONE."""
    apart = vectors[to] - of[:, None, :]
    return np.where(to == NONE, np.inf, np.einsum("ijk,ijk->ij", apart, apart))


def beam_search(vectors: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors that each query finds in ``graph``, nearest first, with squared distances."""
    found = np.full((len(queries), beam), NONE)
    found[:, 0] = entry
    distance = _distances(vectors, queries, found)
    seen = np.zeros((len(queries), beam), bool)
    while True:
        open_ = np.where(seen, np.inf, distance)
        column = open_.argmin(1)
        rows = np.flatnonzero(np.isfinite(open_[np.arange(len(queries)), column]))
        if not len(rows):
            return found, distance
        seen[rows, column[rows]] = True
        near = graph[found[rows, column[rows]]]
        near = np.where((near[:, :, None] == found[rows][:, None, :]).any(2), NONE, near)
        every = np.concatenate([found[rows], near], 1)
        away = np.concatenate([distance[rows], _distances(vectors, queries[rows], near)], 1)
        # Stable, so that a vector which fell out of the beam can't come back on a tie.
        best = np.argsort(away, axis=1, kind="stable")[:, :beam]
        found[rows], distance[rows] = np.take_along_axis(every, best, 1), np.take_along_axis(away, best, 1)
        seen[rows] = np.take_along_axis(np.concatenate([seen[rows], np.zeros(near.shape, bool)], 1), best, 1)


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each of ``nodes``, nearest first.

    The nearest candidate stays and drops every other that it is nearer to, by
    the factor ``slack``, than the node is; and so on with what is left.
    """
    candidates = np.sort(candidates, 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NONE
    candidates[candidates == nodes[:, None]] = NONE
    distance = _distances(vectors, vectors[nodes], candidates)
    points = vectors[candidates]
    norms = np.einsum("ijk,ijk->ij", points, points)
    between = norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    out = np.full((len(nodes), degree), NONE)
    rows = np.arange(len(nodes))
    for k in range(degree):
        first = distance.argmin(1)
        left = np.isfinite(distance[rows, first])
        if not left.any():
            break
        out[left, k] = candidates[left, first[left]]
        distance[slack * slack * between[rows, first] <= distance] = np.inf
        distance[rows, first] = np.inf
    return out


def _add_back_edges(vectors: np.ndarray, graph: np.ndarray, nodes: np.ndarray, degree: int, slack: float, batch: int) -> None:
    """Let the neighbours of ``nodes`` lead back to them; one that gets more edges than fit is pruned again."""
    to, from_ = graph[nodes].ravel(), np.repeat(nodes, graph.shape[1])
    known = (graph[to] == from_[:, None]).any(1)
    to, from_ = to[(to != NONE) & ~known], from_[(to != NONE) & ~known]
    order = np.argsort(to, kind="stable")
    to, from_ = to[order], from_[order]
    targets, first, count = np.unique(to, return_index=True, return_counts=True)
    used = (graph[targets] != NONE).sum(1)
    column = used.repeat(count) + np.arange(len(to)) - first.repeat(count)
    fits = (used + count <= graph.shape[1]).repeat(count)
    graph[to[fits], column[fits]] = from_[fits]
    full = np.flatnonzero(used + count > graph.shape[1])
    for some in np.array_split(full, len(full) // batch + 1):
        if len(some):
            at = first[some][:, None] + np.arange(count[some].max())
            back = np.where(at < (first + count)[some][:, None], from_[np.minimum(at, len(from_) - 1)], NONE)
            kept = robust_prune(vectors, targets[some], np.concatenate([graph[targets[some]], back], 1), degree, slack)
            graph[targets[some]] = NONE
            graph[targets[some], :degree] = kept


def build_graph(vectors: np.ndarray, degree: int = 20, beam: int = 32, slack: float = 1.2, batch: int = 256,
                seed: int = 7) -> tuple[np.ndarray, int]:
    """Neighbour lists, padded with -1 and half as long again as ``degree``, and the entry: the vector nearest the middle."""
    n = len(vectors)
    draw = np.random.default_rng(seed)
    graph = np.full((n, degree + degree // 2), NONE)
    start = np.sort(draw.integers(0, n, (n, degree // 2)), 1)
    start[:, 1:][start[:, 1:] == start[:, :-1]] = NONE
    graph[:, :degree // 2] = -np.sort(-start, 1)
    entry = int(((vectors - vectors.mean(0)) ** 2).sum(1).argmin())
    for relaxed in (1.0, slack):
        for nodes in np.array_split(draw.permutation(n), -(-n // batch)):
            found, _ = beam_search(vectors, graph, entry, vectors[nodes], beam)
            kept = robust_prune(vectors, nodes, np.concatenate([found, graph[nodes]], 1), degree, relaxed)
            graph[nodes] = NONE
            graph[nodes, :degree] = kept
            _add_back_edges(vectors, graph, nodes, degree, relaxed, batch)
    return graph, entry


def usable_vectors(rows: DataFrame) -> DataFrame:
    """The rows (vec_id, embedding) that can be compared: no null or non-finite component, not all zero."""
    whole = F.col("embedding").cast("array<double>")
    finite = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col("vec_id").cast("long"), whole.alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 8192, degree: int = 20,
                       beam: int = 128, query_block: int = 1024) -> DataFrame:
    """The ``k`` vectors found nearest to each query, by Euclidean distance.

    Both tables have vec_id and embedding, of one length. Rows with a null, empty, zero or
    non-finite vector, or no vec_id, take no part. A query doesn't find rows with
    its own vec_id. Returns query_id, rank (from 1), vec_id and score, the
    distance in double precision; ties go to the smaller vec_id. Repeated rows
    of ``vectors`` are one candidate, and repeated queries one query.

    Every distinct vector is a node in the graph of one shard of at most about
    ``shard_rows``; every query searches all shards, in blocks of ``query_block``
    queries. The blocks are written once, and each shard's task reads them in turn.
    A node stands for all rows with its vector, of which the k + 1 smallest vec_ids
    are all that a result can hold.
    """
    asked = new_output_dir(vectors.sparkSession, "queries")
    usable = usable_vectors(vectors)
    n_shards = max(1, -(-usable.count() // shard_rows))

    def build(table: pa.Table) -> pa.Table:
        rows, node = np.unique(np.array(table["embedding"].to_pylist(), np.float64) + 0.0, axis=0, return_inverse=True)
        ids, node = table["vec_id"].to_numpy(), node.ravel()
        firsts = np.append(0, np.cumsum(np.bincount(node)))
        graph, entry = build_graph(rows.astype(np.float32), degree)
        return pa.table({"shard": table["shard"][:1], "ids": [ids[np.lexsort((ids, node))].tobytes()],
                         "firsts": [firsts.astype(np.int64).tobytes()], "vectors": [rows.tobytes()],
                         "graph": [graph.astype(np.int32).tobytes()], "entry": [entry]})

    shard = F.pmod(F.xxhash64("embedding"), F.lit(n_shards))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    nodes = distinct.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    graphs = nodes.withColumn("shard", shard).repartition(n_shards, "shard").groupBy("shard").applyInArrow(
        build, "shard long, ids binary, firsts binary, vectors binary, graph binary, entry long").checkpoint()

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, query_block):
                part = batch.slice(at, query_block)
                yield pa.RecordBatch.from_pydict({
                    "query_ids": [part["vec_id"].to_numpy().tobytes()],
                    "queries": [np.array(part["embedding"].to_pylist(), np.float64).tobytes()]})

    write_parquet(usable_vectors(queries).dropDuplicates(["vec_id"]).mapInArrow(block, "query_ids binary, queries binary"), asked)

    def blocks() -> Iterator[dict]:
        fs, place = pafs.FileSystem.from_uri(asked)
        for file in fs.get_file_info(pafs.FileSelector(place)):
            if file.extension == "parquet":
                with fs.open_input_file(file.path) as source:
                    for batch in pq.ParquetFile(source).iter_batches(1):
                        yield from batch.to_pylist()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist())
        for row, some in ((row, some) for row in shards for some in blocks()):
            ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(some["query_ids"], np.int64)
            firsts = np.frombuffer(row["firsts"], np.int64)
            rows = np.frombuffer(row["vectors"], np.float64).reshape(len(firsts) - 1, -1)
            wanted = np.frombuffer(some["queries"], np.float64).reshape(len(query_ids), -1)
            graph = np.frombuffer(row["graph"], np.int32).reshape(len(rows), -1)
            found, _ = beam_search(rows.astype(np.float32), graph, row["entry"], wanted.astype(np.float32), beam)
            exact = np.sqrt(_distances(rows, wanted, found))
            # One more than k, as the query's own row may be among them.
            near = np.lexsort((ids[firsts[:-1][found]], exact))[:, :k + 1]
            found, exact = np.take_along_axis(found, near, 1), np.take_along_axis(exact, near, 1)
            at = firsts[found][:, :, None] + np.arange(k + 1)
            theirs = ids[np.minimum(at, len(ids) - 1)]
            taken = (at < firsts[found + 1][:, :, None]) & (found != NONE)[:, :, None] & (theirs != query_ids[:, None, None])
            away = np.where(taken, exact[:, :, None], np.inf).reshape(len(query_ids), -1)
            theirs = theirs.reshape(away.shape)
            best = np.lexsort((theirs, away))[:, :k]
            score = np.take_along_axis(away, best, 1)
            keep = np.isfinite(score)
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat(query_ids, keep.sum(1)), "vec_id": np.take_along_axis(theirs, best, 1)[keep], "score": score[keep]})

    found = graphs.mapInArrow(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
