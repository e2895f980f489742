"""Group verified duplicate pairs into connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm.staging import materialize_with_metrics
from linernotes.operators.components import connected_components

EDGE_SCHEMA = "src bigint, dst bigint"


def build_spanning_edges(nodes: np.ndarray, root_indices: np.ndarray) -> pa.Table:
    """Return one edge from each non-root node to its root, instead of all pairwise edges."""
    is_non_root = nodes != nodes[root_indices]
    return pa.table(
        {"src": nodes[is_non_root], "dst": nodes[root_indices[is_non_root]]}
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized ``(node, component)`` row for every node that has an edge.

    Each component is identified by one of its nodes.
    """
    materialized_edges, metrics = materialize_with_metrics(edges, n_links=F.count("*"))
    return connected_components(materialized_edges, most_edges=metrics["n_links"])
