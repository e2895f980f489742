"""Executor-side step of connected components: contract edges in blocks of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def min_component_labels(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in 0..n-1 with the smallest node in its connected component."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent


def _contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["high"].to_numpy(), edges["low"].to_numpy()])
    ranks = np.concatenate(
        [edges["high_rank"].to_numpy(), edges["low_rank"].to_numpy()]
    )
    _, first_indices, local_ids = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = nodes[min_component_labels(len(nodes), *np.split(local_ids, 2))]
    is_first = np.arange(len(nodes)) == 0
    return pa.record_batch({"node": nodes, "root": roots, "opens_block": is_first})


def contract_blocks(
    batches: Iterable[pa.RecordBatch], block_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its component within each block of edges."""
    block, n_edges = [], 0
    for batch in batches:
        block.append(batch)
        n_edges += batch.num_rows
        if n_edges >= block_edges:
            yield _contract_edges(block)
            block, n_edges = [], 0
    if n_edges:
        yield _contract_edges(block)
