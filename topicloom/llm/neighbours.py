"""Approximate nearest neighbour search by inner product, using one small-world graph per shard.

Vectors are hash-partitioned by id into fixed-size shards, so clusters and duplicate vectors cannot cause task skew.
The index is an ordinary table with one row of flat arrays per shard, which can be written and read like any
other. Queries run against every shard in blocks, and the per-shard top-k results are merged for each query.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.llm import ragged
from topicloom.llm.frames import deduplicate_rows, map_groups, materialize
from topicloom.llm.small_world import build_layers, search_layers
from topicloom.llm.words import mix64

# Node i represents ``copies[i]`` identical vectors. ``ids`` is ordered by node, and layers are stored bottom-up.
_INDEX = (
    "shard int, dimension int, ids array<long>, copies array<long>, vectors array<double>, "
    "layer_sizes array<long>, neighbours array<int>"
)
_MATCHES = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_NUMBERS_PER_STEP = 2**21

# Maps (index row, node vectors, query vectors) to each query's candidate nodes, padded with -1.
CandidateFinder = Callable[[pa.StructScalar, np.ndarray, np.ndarray], np.ndarray]


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping null ids and null, empty, zero, incomplete or non-finite vectors."""
    vectors = df.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def build_index(
    df: DataFrame, degree: int = 16, beam_width: int = 80, shard_rows: int = 8192
) -> DataFrame:
    """Index the rows of ``df`` that pass ``filter_valid_vectors``. Vectors of different dimensions get separate graphs."""
    if not 2 <= degree <= beam_width:
        raise ValueError("the degree must lie between 2 and the beam width")
    df = deduplicate_rows(df.select("vec_id", "embedding"), "vec_id")
    num_shards = max(1, math.ceil(df.count() / shard_rows))

    def build_shard(shard):
        dimensions = shard["embedding"].value_lengths()
        graphs = [
            _build_graph(shard.filter(pc.equal(dimensions, dim)), degree, beam_width)
            for dim in dimensions.unique()
        ]
        return {name: [graph[name] for graph in graphs] for name in graphs[0]}

    sharded_df = filter_valid_vectors(df).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    )
    return materialize(
        map_groups(sharded_df, "shard", build_shard, _INDEX, num_shards), "graphs"
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 128,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` needs ``vec_id`` and ``embedding``; other columns are ignored. Scores are inner products of the original
    vectors in double precision, and ties go to the smaller id. A query never matches its own id or a vector of another
    dimension. Rows are deduplicated and must pass ``filter_valid_vectors``. A larger ``beam_width`` improves recall.
    """

    def search_graph(graph, vectors, query_vectors):
        layer_sizes = _get_graph_array(graph, "layer_sizes")
        layers = np.split(
            _get_graph_array(graph, "neighbours").reshape(layer_sizes.sum(), -1),
            np.cumsum(layer_sizes)[:-1],
        )
        return search_layers(
            _rescale_vectors(vectors),
            layers,
            _rescale_vectors(query_vectors, axis=1),
            max(beam_width, k + 1),
        )

    return _search_shards(index, queries, k, block_rows, search_graph)


def search_exact(
    index: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 8192
) -> DataFrame:
    """Return the exact neighbours that ``search_index`` approximates, using brute-force search."""

    def search_brute_force(_, vectors, query_vectors):
        chunks = np.array_split(
            query_vectors,
            math.ceil(len(query_vectors) * len(vectors) / _NUMBERS_PER_STEP),
        )
        return np.vstack(
            [
                np.argsort(-chunk @ vectors.T, axis=1)[:, : 2 * k + 1].copy()
                for chunk in chunks
            ]
        )

    return _search_shards(index, queries, k, block_rows, search_brute_force)


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact_df`` that appear in ``approx_df``, or 1 if ``exact_df`` is empty."""
    joined_df = exact_df.join(
        approx_df.select("query_id", "vec_id", F.lit(True).alias("found")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined_df.selectExpr("coalesce(avg(IF(found, 1, 0)), 1)").first()[0]


def _get_graph_array(graph: pa.StructScalar, name: str) -> np.ndarray:
    return graph[name].values.to_numpy()


def _as_arrays(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Convert rows of the same dimension to id and vector arrays, deduplicated and sorted by id."""
    vectors = pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
    distinct = np.unique(
        np.column_stack([rows["vec_id"].to_numpy(), vectors.view(np.int64)]), axis=0
    )
    return distinct[:, 0], distinct[:, 1:].copy().view(np.float64)


def _rescale_vectors(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Rescale vectors and cast to float32, preserving ranking while preventing overflow in inner products."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _build_graph(rows: pa.RecordBatch, degree: int, beam_width: int) -> dict:
    ids, vectors = _as_arrays(rows)
    vectors, first_indices, inverse_indices = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    permutation = np.argsort(mix64(ids[first_indices]), kind="stable")
    vectors = vectors[permutation]
    nodes = np.argsort(permutation)[inverse_indices.ravel()]
    layers = build_layers(_rescale_vectors(vectors), degree, beam_width)
    return {
        "shard": rows["shard"][0].as_py(),
        "dimension": vectors.shape[1],
        "ids": ids[np.argsort(nodes, kind="stable")],
        "copies": np.bincount(nodes),
        "vectors": vectors.ravel(),
        "layer_sizes": [len(layer) for layer in layers],
        "neighbours": np.vstack(layers).ravel(),
    }


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    find_candidates: CandidateFinder,
) -> DataFrame:
    """Cogroup every shard with every query block, search each pair, and merge the top ``k`` results per query."""
    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    queries = deduplicate_rows(queries.select("vec_id", "embedding"), "vec_id")
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    block_id = F.pmod(F.hash("vec_id"), F.lit(num_blocks))
    task_graphs = index.withColumn(
        "task",
        F.expr(
            f"explode(sequence(shard, {num_shards * num_blocks - 1}, {num_shards}))"
        ),
    )
    task_queries = filter_valid_vectors(queries).withColumn(
        "task",
        F.explode(F.sequence(block_id * num_shards, (block_id + 1) * num_shards - 1)),
    )

    def search_shard(graph_rows, query_rows):
        batches = []
        for graph in graph_rows.to_struct_array() if len(graph_rows) else ():
            same_dim_queries = query_rows.filter(
                pc.equal(
                    pc.list_value_length(query_rows["embedding"]), graph["dimension"]
                )
            )
            if len(same_dim_queries):
                batches += _rerank_candidates(
                    graph, *_as_arrays(same_dim_queries), k, find_candidates
                )
        return pa.Table.from_batches(batches, _MATCHES)

    left, right = (
        df.repartition(2 * num_shards * num_blocks, "task").groupBy("task")
        for df in (task_graphs, task_queries)
    )
    matches = left.cogroup(right).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _rerank_candidates(
    graph: pa.StructScalar,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    find_candidates: CandidateFinder,
) -> list:
    """Score the nodes from ``find_candidates`` using the original vectors, and keep the top ``k`` ids per query."""
    ids = _get_graph_array(graph, "ids")
    copies = _get_graph_array(graph, "copies")
    vectors = _get_graph_array(graph, "vectors").reshape(len(copies), -1)
    id_offsets = ragged.lengths_to_bounds(copies)
    candidates = find_candidates(graph, vectors, queries)
    batch_size = max(
        1, _NUMBERS_PER_STEP // (candidates.shape[1] * max(vectors.shape[1], k))
    )
    batches = []
    for start in range(0, len(queries), batch_size):
        rows, cols = np.nonzero(candidates[start : start + batch_size] >= 0)
        rows += start
        nodes = candidates[rows, cols]
        scores = (queries[rows] * vectors[nodes]).sum(axis=1)
        # Among identical vectors, only the smallest ids can reach the top k. Take one extra in case of a self-match.
        id_counts = np.minimum(copies[nodes], k + 1)
        rows = np.repeat(rows, id_counts)
        scores = np.repeat(scores, id_counts)
        candidate_ids = ids[ragged.concat_ranges(id_offsets[nodes], id_counts)]
        order = np.lexsort((candidate_ids, -scores, rows))
        order = order[candidate_ids[order] != query_ids[rows[order]]]
        top_k = order[ragged.concat_ranges(0, np.bincount(rows[order] - start)) < k]
        batches.append(
            pa.record_batch(
                [query_ids[rows[top_k]], candidate_ids[top_k], scores[top_k]],
                schema=_MATCHES,
            )
        )
    return batches
