"""Reduce links between shingle sets to the fewest edges that preserve the connected components."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import Batches, map_batches
from tillhouse.operators.components import connected_components
from tillhouse.session import materialize, release

LINK = "set_id long, root long"
LINKS_PER_TASK = 1_000_000


def build_component_links(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    """Reduce edges (index pairs into ``ids``) to one ``LINK`` per id to its component's minimum id."""
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    inverse = inverse.astype(np.int32)
    parent = np.arange(len(unique_ids), dtype=np.int32)
    src, dst = inverse[src], inverse[dst]
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    links = pa.record_batch({"set_id": unique_ids, "root": unique_ids[parent]})
    return links.filter(unique_ids != unique_ids[parent])


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return one ``LINK`` from each non-root id to its root, the minimum id in its component.

    Each task first compacts a bounded partition of the links, which saves passes over the full graph.
    """
    links = materialize(links)
    partitioned = links.repartition(math.ceil((links.count() + 1) / LINKS_PER_TASK))
    roots = connected_components(
        map_batches(partitioned, _compact_links, LINK), "set_id", "root"
    )
    release(links)
    return roots.toDF("set_id", "root")


def _compact_links(batches: Batches) -> Batches:
    if edges := [np.stack([batch["set_id"], batch["root"]]) for batch in batches]:
        ids = np.concatenate(edges, axis=1)
        yield build_component_links(
            ids.ravel(), *np.arange(ids.size).reshape(ids.shape)
        )
