"""NumPy kernels that process a single block of edges within a task."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNREACHED = np.iinfo(np.int64).max


def _index_nodes(edges: pd.DataFrame) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    codes, nodes = pd.factorize(
        pd.concat([edges["src"], edges["dst"]], ignore_index=True)
    )
    return nodes, codes[: len(edges)], codes[len(edges) :]


def link_to_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to its root: the lowest-priority node in its connected component within this block."""
    nodes, src, dst = _index_nodes(edges)
    priority = np.empty(len(nodes), np.int64)
    priority[src], priority[dst] = edges["src_priority"], edges["dst_priority"]
    order = np.argsort(priority, kind="stable")
    rank = np.argsort(order)
    src = rank[src]
    dst = rank[dst]
    nodes = nodes[order]
    priority = priority[order]

    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame(
        {
            "graph": edges["graph"].iat[0],
            "node": nodes,
            "root": nodes[root],
            "priority": priority[root],
        }
    )


def lower_costs(labels: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Relax this block's edges to convergence for each search and return the costs that improved."""
    nodes, src, dst = _index_nodes(edges)
    is_timetable = "departs" in edges
    weight = edges["ready" if is_timetable else "length"].to_numpy()
    deadline = edges["departs"].to_numpy() if is_timetable else _UNREACHED

    updates = [labels.loc[[], ["graph", "search", "node", "cost"]]]
    labels = labels.assign(at=nodes.get_indexer(labels["node"]))
    for (graph, search), search_labels in labels[labels["at"] >= 0].groupby(
        ["graph", "search"]
    ):
        initial_costs = np.full(len(nodes), _UNREACHED)
        initial_costs[search_labels["at"]] = search_labels["cost"]
        costs = initial_costs.copy()
        active = initial_costs < _UNREACHED
        while active.any():
            usable = np.flatnonzero(active[src] & (costs[src] <= deadline))
            candidate_costs = (
                weight[usable] if is_timetable else costs[src[usable]] + weight[usable]
            )
            previous_costs = costs.copy()
            np.minimum.at(costs, dst[usable], candidate_costs)
            active = costs < previous_costs
        changed = costs < initial_costs
        updates.append(
            pd.DataFrame(
                {
                    "graph": graph,
                    "search": search,
                    "node": nodes[changed],
                    "cost": costs[changed],
                }
            )
        )
    return pd.concat(updates, ignore_index=True)
