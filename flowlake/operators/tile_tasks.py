"""Executor-side functions that process graph edges grouped by spatial tile."""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_roots(edges: pa.Table) -> pa.Table:
    """Use union-find to map each `node` to `root`, the smallest node in its connected component."""
    parent: dict = {}

    def find_root(node):
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node] = parent[parent_node]
            node = parent_node
        return node

    for edge in zip(
        edges["source"].to_pylist(), edges["target"].to_pylist(), strict=True
    ):
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    node_type = edges["source"].type
    roots = [find_root(node) for node in parent]
    return pa.table(
        {"node": pa.array(list(parent), node_type), "root": pa.array(roots, node_type)}
    )
