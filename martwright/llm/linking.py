"""Group verified pairs into connected components without shuffling every edge of a dense component."""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.components import connected_components
from martwright.operators.joins import lookup, disable_broadcast, prepare_for_skew_join
from martwright.storage.scratch import materialize_measuring

_EDGE_BATCH_SIZE = 1 << 20


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to star graphs that link each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``smallest``, the minimum ``first`` value in its connected component.

    ``edges`` has the columns ``node`` and ``other``. Edges are first reduced to star graphs in bounded batches, which
    shortens paths and avoids most of the distributed iterations. An isolated node gets its own ``first`` value.
    """
    edges, counts = materialize_measuring(
        edges.select("node", "other"), "verified-links", links=F.count("*")
    )
    star_edges = edges.coalesce(
        math.ceil((counts["links"] + 1) / _EDGE_BATCH_SIZE)
    ).mapInArrow(_reduce_edge_batches, edges.schema)
    components = connected_components(star_edges, "node", "other")
    connected_nodes = nodes.join(disable_broadcast(components), "node")
    component_labels = connected_nodes.groupBy("component").agg(
        F.min("first").alias("smallest")
    )
    node_labels = disable_broadcast(components).join(
        prepare_for_skew_join(component_labels), "component"
    )
    labelled_nodes = lookup(nodes, disable_broadcast(node_labels), "node")
    return labelled_nodes.select(
        "node", F.coalesce("smallest", "first").alias("smallest")
    )


def _reduce_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in chain(batches, [None]):
        if buffer and (batch is None or sum(map(len, buffer)) >= _EDGE_BATCH_SIZE):
            endpoints, buffer = (
                column.to_numpy() for column in pa.Table.from_batches(buffer).columns
            ), []
            yield pa.record_batch(
                list(reduce_to_star_edges(*endpoints)), ["node", "other"]
            )
        buffer.append(batch)
