"""Naive reference implementation of connected components, using breadth-first search."""

from collections.abc import Sequence


def find_connected_components(
    ids: Sequence[int | None], adjacency: Sequence[Sequence[int]]
) -> list:
    """Return the minimum ID in each row's component. ``adjacency`` lists neighbors by row index."""
    component_ids: dict[int, int | None] = {}
    for idx in range(len(ids)):
        if idx not in component_ids:
            visited, frontier = {idx}, {idx}
            while (
                frontier := {
                    neighbor for node in frontier for neighbor in adjacency[node]
                }
                - visited
            ):
                visited |= frontier
            non_null_ids = (ids[node] for node in visited if ids[node] is not None)
            component_ids |= dict.fromkeys(visited, min(non_null_ids, default=None))
    return [component_ids[idx] for idx in range(len(ids))]
