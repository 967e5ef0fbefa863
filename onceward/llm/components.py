"""Compute connected components, either within a task using NumPy or over an edge table using Spark."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onceward.runtime.scratch import materialize, temporary_tables

EDGE_SCHEMA = "node long, other long"


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(links: DataFrame, max_local_edges: int = 200_000) -> DataFrame:
    """Return ``node, component`` for every node in ``links``, labelling each component with one of its nodes.

    Each contraction pass maps every node to the lowest-hash node among itself and its neighbours, which roughly
    halves a path and collapses a star. Passes are materialized to shared storage, and map-side aggregation handles
    high-degree nodes. Once at most ``max_local_edges`` edges remain, a single task finishes with union-find.
    """
    with temporary_tables() as save_result:
        links, mappings = materialize(links), []
        while not mappings or links.count() > max_local_edges:
            mappings.append(materialize(_min_hash_neighbours(links)))
            links = materialize(_contract_edges(links, mappings[-1]))
        labels = links.groupBy(F.lit(True)).applyInArrow(
            _compute_local_components, "node long, component long"
        )
        for mapping in reversed(mappings):
            leader_labels = labels.toDF("leader", "component")
            labels = mapping.join(leader_labels, "leader", "left").select(
                "node", F.coalesce("component", "leader")
            )
        return save_result(labels.toDF("node", "component"))


def with_component_id(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``nodes``: the minimum ``first_id`` in each node's connected component."""
    components = connected_components(links)
    min_ids = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("smallest"))
    )
    node_min_ids = components.join(materialize(min_ids), "component")
    return nodes.join(node_min_ids, "node", "left").select(
        *nodes.columns, F.coalesce("smallest", "first_id").alias("component_id")
    )


def _min_hash_neighbours(links: DataFrame) -> DataFrame:
    min_hash_node = F.when(
        F.xxhash64("node") < F.xxhash64("other"), F.col("node")
    ).otherwise(F.col("other"))
    endpoints = links.select(
        F.explode(F.array("node", "other")).alias("end"), min_hash_node.alias("leader")
    )
    return (
        endpoints.groupBy("end")
        .agg(F.min_by("leader", F.xxhash64("leader")))
        .toDF("node", "leader")
    )


def _contract_edges(links: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = links.join(mapping.toDF("node", "one"), "node").join(
        mapping.toDF("other", "two"), "other"
    )
    cross_edges = relabelled.where(F.col("one") != F.col("two"))
    return cross_edges.select(
        F.least("one", "two").alias("node"), F.greatest("one", "two").alias("other")
    ).distinct()


def _compute_local_components(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["other"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.link(*np.split(node_indices, 2))
    return pa.table({"node": nodes, "component": nodes[union_find.roots]})
