"""Approximate nearest neighbours by one navigable small-world graph for each shard.

Distinct vectors are dealt to shards of bounded size by hash.  A shard's graph
has layers: the lowest holds all vectors, and each above it the first sixteenth
of the one below in a random order.  Neighbours are kept as one flat array.  A
search runs in every shard and the shards' best answers are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 8192
#: Neighbours to each side: the nearest of all, the nearest of those that came
#: before in the random order (these reach far), and ones that came after.
NEAREST, EARLIER, LATER = 16, 8, 8
WIDTH = NEAREST + EARLIER + LATER
LAYER_STEP = 16
#: Candidates that a search keeps, and how many of them it follows at once.
BEAM, FOLLOWED = 192, 4
#: Queries that are searched together, and bytes of query vectors that a task takes at most.
#: Each graph is shuffled once for every so many bytes of queries.
QUERY_BLOCK, QUERY_BYTES = 2048, 32 << 20


def _top(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of each row's ``count`` highest scores; -1 where there are fewer columns."""
    if scores.shape[1] <= count:
        return np.pad(np.argsort(-scores, axis=1), ((0, 0), (0, count - scores.shape[1])), constant_values=-1)
    return np.argpartition(-scores, count - 1, axis=1)[:, :count]


def layer_sizes(count: int) -> list[int]:
    sizes = [count]
    while sizes[-1] > 2 * LAYER_STEP:
        sizes.append(sizes[-1] // LAYER_STEP)
    return sizes


def build_graph(unit: np.ndarray) -> np.ndarray:
    """Neighbours of unit vectors in random order, layer after layer, ``WIDTH`` each (-1: none)."""
    layers = []
    for size in layer_sizes(len(unit)):
        links = np.full((size, WIDTH), -1, np.int32)
        taken = np.zeros(size, np.int64)
        for start in range(0, size, 1024):
            rows = np.arange(start, min(start + 1024, size))
            scores = unit[rows] @ unit[:size].T
            scores[np.arange(len(rows)), rows] = -np.inf
            links[rows, :NEAREST] = _top(scores, NEAREST)
            before = 2 ** np.floor(np.log2(np.maximum(rows, 1))).astype(int)
            for half in np.unique(before[rows > 0]):
                some = np.flatnonzero((before == half) & (rows > 0))
                found = _top(scores[some][:, :half], EARLIER)
                links[rows[some], NEAREST:NEAREST + EARLIER] = found
                nearest = np.argmax(scores[some][:, :half], axis=1)
                for node, parent in zip(rows[some].tolist(), nearest.tolist()):
                    if taken[parent] < LATER:
                        links[parent, NEAREST + EARLIER + taken[parent]] = node
                        taken[parent] += 1
        # A lone vector is its own nearest, which its score of -inf marks.
        links[links == np.arange(size)[:, None]] = -1
        layers.append(links)
    return np.concatenate(layers)


def search_graph(unit: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Up to ``beam`` near vectors for each query, in no order; -1 where there are fewer."""
    sizes = layer_sizes(len(unit))
    starts = np.cumsum([0, *sizes])
    count, every = len(queries), np.arange(len(queries))
    at = np.zeros(count, np.int64)
    best = queries @ unit[0]
    for layer in range(len(sizes) - 1, 0, -1):
        moving = every
        while len(moving):
            near = links[starts[layer] + at[moving]]
            scores = np.where(near < 0, -np.inf, np.einsum("qd,qwd->qw", queries[moving], unit[near]))
            pick = scores.argmax(axis=1)
            top = scores[np.arange(len(moving)), pick]
            better = top > best[moving]
            moving, near, pick = moving[better], near[better], pick[better]
            at[moving], best[moving] = near[np.arange(len(moving)), pick], top[better]
    nodes, scores = np.full((count, beam), -1), np.full((count, beam), -np.inf, np.float32)
    followed = np.ones((count, beam), bool)
    nodes[:, 0], scores[:, 0], followed[:, 0] = at, best, False
    seen = np.zeros((count, len(unit) + 1), bool)
    seen[every, at] = seen[:, -1] = True
    live = every
    while len(live):
        open_scores = np.where(followed[live], -np.inf, scores[live])
        pick = np.argpartition(-open_scores, FOLLOWED - 1, axis=1)[:, :FOLLOWED]
        row = np.arange(len(live))[:, None]
        ok = np.isfinite(open_scores[row, pick])
        live, pick, ok = live[ok.any(axis=1)], pick[ok.any(axis=1)], ok[ok.any(axis=1)]
        if not len(live):
            break
        row = live[:, None]
        near = np.where(ok[..., None], links[np.where(ok, nodes[row, pick], 0)], -1).reshape(len(live), -1)
        followed[row, pick] = True
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[row, near]] = -1
        seen[row, near] = True
        new_row, new_column = np.nonzero(near >= 0)
        new = np.full(near.shape, -np.inf, np.float32)
        new[new_row, new_column] = np.einsum("nd,nd->n", queries[live[new_row]], unit[near[new_row, new_column]])
        all_scores = np.concatenate([scores[live], new], axis=1)
        keep = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
        row = np.arange(len(live))[:, None]
        nodes[live] = np.concatenate([nodes[live], near], axis=1)[row, keep]
        followed[live] = np.concatenate([followed[live], near < 0], axis=1)[row, keep]
        scores[live] = all_scores[row, keep]
    return np.where(np.isfinite(scores), nodes, -1)


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: not null, of finite numbers, not all zero."""
    return (F.col(vector).isNotNull() & F.exists(vector, lambda x: x != 0)
            & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))


def build_index(vectors: DataFrame, copies: int, vec_id: str = "vec_id", vector: str = "embedding",
                shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The graphs as a table: one row for each shard.

    Equal vectors are one node, which keeps its ``copies`` smallest ids: enough
    for answers of one fewer.  Vectors without a direction or an id take no
    part; those of different lengths are never compared.
    """
    rows = (vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & usable("vector")))
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = (rows.withColumn("_place", place).where(F.col("_place") <= copies)
             .groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
             .withColumn("size", F.size("vector")).checkpoint())
    counts = nodes.groupBy("size").agg(F.ceil(F.count("*") / shard_vectors).cast("int").alias("shards"))
    sharded = nodes.join(counts, "size").withColumn("shard", F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int"))

    def build(table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        order = np.random.default_rng(len(table)).permutation(len(table))
        original = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)[order]
        ids = np.full((len(table), copies), -1, np.int64)
        for k, i in enumerate(order.tolist()):
            own = table["ids"][i].as_py()
            ids[k, :len(own)] = own
        links = build_graph(_unit(original).astype(np.float32))
        return pa.table({"size": pa.array([size], pa.int32()), "shards": table["shards"][:1], "shard": table["shard"][:1],
                         "count": pa.array([len(ids)], pa.int32()), "ids": [ids.tobytes()], "present": [(ids != -1).tobytes()],
                         "vectors": [original.tobytes()], "links": [links.tobytes()]})

    return (sharded.groupBy("size", "shard").applyInArrow(
        build, "size int, shards int, shard int, count int, ids binary, present binary, vectors binary, links binary")
        .checkpoint())


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def search(index: DataFrame, queries: DataFrame, count: int, vec_id: str = "vec_id", vector: str = "embedding",
           query_bytes: int = QUERY_BYTES) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``count`` nearest other vectors found.

    The score is the cosine in double precision; of equal scores, the smaller id
    comes first.  Queries run in blocks, each through every shard.
    """
    asked = (queries.select(F.col(vec_id).alias("query_id"), F.col(vector).cast("array<double>").alias("query"))
             .where(F.col("query_id").isNotNull() & usable("query")).distinct())
    total = asked.agg(F.sum(F.size("query").cast("bigint") * 8)).first()[0] or 0
    blocks = -(-total // query_bytes) or 1
    shards = index.select(F.col("size").alias("_size"), F.col("shard").alias("_shard"))
    asked = (asked.withColumn("size", F.size("query")).withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .join(shards, F.col("size") == F.col("_size")))
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def run(graph: pa.Table, wanted: pa.Table) -> pa.Table:
        none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(graph) or not len(wanted):
            return none
        row = {c: graph[c][0].as_py() for c in graph.column_names}
        nodes, size = row["count"], row["size"]
        original = np.frombuffer(row["vectors"]).reshape(nodes, size)
        ids = np.frombuffer(row["ids"], np.int64).reshape(nodes, -1)
        present = np.frombuffer(row["present"], bool).reshape(nodes, -1)
        links = np.frombuffer(row["links"], np.int32).reshape(-1, WIDTH)
        unit, lengths = _unit(original).astype(np.float32), np.linalg.norm(original, axis=1)

        def nearest(own: np.ndarray, query: np.ndarray) -> pa.Table:
            found = search_graph(unit, links, _unit(query).astype(np.float32))
            at, column = np.nonzero(found >= 0)
            node = found[at, column]
            score = np.einsum("nd,nd->n", query[at], original[node]) / (np.linalg.norm(query, axis=1)[at] * lengths[node])
            copy = np.repeat(np.arange(len(at)), ids.shape[1])
            at, score, answer, real = at[copy], score[copy], ids[node].ravel(), present[node].ravel()
            real &= answer != own[at]
            at, score, answer = at[real], score[real], answer[real]
            order = np.lexsort([answer, -score, at])
            at, score, answer = at[order], score[order], answer[order]
            best = np.arange(len(at)) - np.searchsorted(at, at) < count
            return pa.table({"query_id": own[at[best]], "vec_id": answer[best], "score": score[best]})

        blocks = (wanted.slice(start, QUERY_BLOCK).combine_chunks() for start in range(0, len(wanted), QUERY_BLOCK))
        return pa.concat_tables([nearest(block["query_id"].to_numpy(), np.asarray(pc.list_flatten(block["query"])).reshape(-1, size))
                                 for block in blocks])

    hits = asked.groupBy("size", "_shard", "block").cogroup(graphs.groupBy("size", "shard", "block")).applyInArrow(
        lambda wanted, graph: run(graph, wanted), "query_id bigint, vec_id bigint, score double")
    # An id whose vector was given twice counts once, with its better score.
    hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
