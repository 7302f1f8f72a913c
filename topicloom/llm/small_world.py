"""Per-shard hierarchical navigable small world (HNSW) index for maximum inner product search.

Follows Malkov and Yashunin (2018). Node ids are assigned in random order and each layer holds a prefix of them, so
a layer is a matrix of neighbour ids padded with -1, and node 0 is the entry point. To vectorize the work with NumPy,
nodes are inserted in batches and many searches run together, each expanding one node per step.
"""

from __future__ import annotations

import numpy as np

from topicloom.llm import ragged

# Approximate number of elements in the temporary arrays of one search or insertion batch.
_ELEMENTS_PER_BATCH = 2**22
# Vectors are gathered in blocks of this many elements, so they are still in the CPU cache when multiplied.
_ELEMENTS_PER_CACHE_BLOCK = 2**15

# A beam entry is packed into an int64: the negated score in the high 32 bits, then the node id, then an "expanded"
# bit. Sorting a beam therefore orders it by descending score, breaking ties by lowest node id.
_NO_ENTRY = np.iinfo(np.int64).max


def build_layers(vectors: np.ndarray, degree: int, beam_width: int) -> list[np.ndarray]:
    """Build the layers, returned bottom first. New nodes get up to ``degree`` links and can grow to twice that."""
    sizes = [len(vectors)]
    while sizes[-1] >= 2 * degree:
        sizes.append(sizes[-1] // degree)
    layers = [np.full((size, 2 * degree), -1, np.int32) for size in sizes]
    batch_size = max(
        1, _ELEMENTS_PER_BATCH // (beam_width * (vectors.shape[1] + beam_width))
    )
    n_inserted = 1
    while n_inserted < len(vectors):
        stop = min(
            n_inserted + min(n_inserted, batch_size),
            *(size for size in sizes if size > n_inserted),
        )
        new_nodes = np.arange(n_inserted, stop)
        # Nodes in the same batch are not yet reachable through the graph, so compare them pairwise.
        batch_entries = _encode_entries(
            vectors[new_nodes] @ vectors[new_nodes].T, new_nodes
        )
        np.fill_diagonal(batch_entries, _NO_ENTRY)
        nearest = np.zeros(len(new_nodes), np.int64)
        for links in reversed(layers):
            in_layer = stop <= len(links)
            beams = _search_layer(
                vectors,
                links,
                vectors[new_nodes],
                nearest,
                beam_width if in_layer else 1,
            )
            nearest = _decode_nodes(beams[:, 0])
            if in_layer:
                candidates = _decode_nodes(
                    np.sort(np.hstack([beams, batch_entries]))[:, :beam_width]
                )
                links[new_nodes, :degree] = _select_diverse_neighbours(
                    vectors, new_nodes, candidates, degree
                )
                _add_reverse_links(vectors, links, new_nodes)
        n_inserted = stop
    return layers


def search_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the top ``beam_width`` nodes found for each query, by descending score and padded with -1."""
    results = np.empty((len(queries), beam_width), np.int64)
    batch_size = max(
        1,
        _ELEMENTS_PER_BATCH
        // (len(vectors) // 4 + layers[0].shape[1] * vectors.shape[1]),
    )
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        nearest = np.zeros(len(batch), np.int64)
        for links in reversed(layers[1:]):
            nearest = _decode_nodes(
                _search_layer(vectors, links, batch, nearest, 1)[:, 0]
            )
        results[start : start + batch_size] = _decode_nodes(
            _search_layer(vectors, layers[0], batch, nearest, beam_width)
        )
    return results


def _encode_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32)
    sortable_bits = bits ^ (bits >> 31 & 0x7FFFFFFF)
    return sortable_bits.astype(np.int64) << 32 | nodes << 1


def _decode_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32).astype(np.int64) >> 1


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run a best-first search for each query until every node in its beam has been expanded."""
    active = np.arange(len(queries))
    max_degree = links.shape[1]
    stride = len(links) + 1
    # Each query has one flag for the -1 padding, which is always marked visited, followed by one flag per node.
    unvisited = np.ones(len(queries) * stride, bool)
    unvisited[::stride] = unvisited[active * stride + 1 + entry_points] = False
    beams = np.empty((len(queries), beam_width), np.int64)
    # One row per active search: its beam, followed by space for the neighbours from one expansion.
    buffer = np.full((len(queries), beam_width + max_degree), _NO_ENTRY)
    buffer[:, 0] = _encode_entries(
        _compute_inner_products(queries, active, vectors, entry_points), entry_points
    )
    while True:
        expanded = (buffer.astype(np.uint8) & 1).view(bool)[:, :beam_width]
        rows = np.arange(len(buffer))
        best = expanded.argmin(axis=1)
        if (done := expanded[rows, best]).any():
            beams[active[done]] = buffer[done, :beam_width]
            if done.all():
                return beams
            active = active[~done]
            buffer = buffer[~done]
            best = best[~done]
            rows = rows[: len(best)]
        neighbours = links.take(_decode_nodes(buffer[rows, best]), 0)
        buffer[rows, best] |= 1

        flag_indices = neighbours + (active * stride + 1)[:, None]
        positions = np.flatnonzero(unvisited.take(flag_indices))
        unvisited[flag_indices.take(positions)] = False
        rows = positions // max_degree
        candidates = neighbours.take(positions)
        buffer[:, beam_width:] = _NO_ENTRY
        scores = _compute_inner_products(
            queries, active.take(rows), vectors, candidates
        )
        buffer.ravel()[positions + (rows + 1) * beam_width] = _encode_entries(
            scores, candidates
        )
        buffer.sort()


def _compute_inner_products(
    queries: np.ndarray,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    nodes: np.ndarray,
) -> np.ndarray:
    """Compute the inner product of each (query, node) pair."""
    products = np.empty(len(nodes), vectors.dtype)
    block_size = max(1, _ELEMENTS_PER_CACHE_BLOCK // vectors.shape[1])
    for start in range(0, len(nodes), block_size):
        block = slice(start, start + block_size)
        np.vecdot(
            queries.take(query_indices[block], 0),
            vectors.take(nodes[block], 0),
            out=products[block],
        )
    return products


def _select_diverse_neighbours(
    vectors: np.ndarray, base_nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select the nearest neighbours, deprioritizing candidates closer to a selected one than to the base node."""
    scores = np.einsum("bcd,bd->bc", vectors.take(candidates, 0), vectors[base_nodes])
    scores[candidates < 0] = -np.inf
    order = np.argsort(-scores, axis=1)
    candidates = np.take_along_axis(candidates, order, 1)
    scores = np.take_along_axis(scores, order, 1)
    candidate_vectors = vectors.take(candidates, 0)
    occludes = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :]
    )
    deferred = candidates < 0
    for rank in range(candidates.shape[1] - 1):
        deferred[:, rank + 1 :] |= (
            occludes[:, rank, rank + 1 :] & ~deferred[:, rank, None]
        )
    return np.take_along_axis(
        candidates, np.argsort(deferred, axis=1, kind="stable")[:, :count], 1
    )


def _add_reverse_links(
    vectors: np.ndarray, links: np.ndarray, new_nodes: np.ndarray
) -> None:
    """Link each new node's neighbours back to it, and prune neighbour lists that exceed the maximum degree."""
    max_degree = links.shape[1]
    sources = np.repeat(new_nodes, max_degree)
    targets = links[new_nodes].ravel()
    sources = sources[targets >= 0]
    targets = targets[targets >= 0]
    missing = (links[targets] != sources[:, None]).all(axis=1)
    order = np.flatnonzero(missing)[np.argsort(targets[missing], kind="stable")]
    nodes, n_added = np.unique(targets[order], return_counts=True)
    n_existing = (links[nodes] >= 0).sum(axis=1)
    candidates = np.full(
        (len(nodes), max_degree + n_added.max(initial=0)), -1, np.int32
    )
    candidates[:, :max_degree] = links[nodes]
    candidates[
        ragged.row_indices(n_added), ragged.concat_ranges(n_existing, n_added)
    ] = sources[order]
    links[nodes] = candidates[:, :max_degree]

    degrees = n_existing + n_added
    to_prune = np.flatnonzero(degrees > max_degree)
    to_prune = to_prune[np.argsort(-degrees[to_prune], kind="stable")]
    while len(to_prune):
        width = degrees[to_prune[0]]
        batch, to_prune = np.split(
            to_prune,
            [max(1, _ELEMENTS_PER_BATCH // 4 // (width * (vectors.shape[1] + width)))],
        )
        links[nodes[batch]] = _select_diverse_neighbours(
            vectors, nodes[batch], candidates[batch, :width], max_degree
        )
