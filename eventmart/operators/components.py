"""Connected components of an undirected graph with integer edge columns `src` and `dst`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from eventmart.operators.sized import sized_join
from eventmart.scratch import Measured, measure


def connected_components(
    edges: DataFrame, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Label each `node` with its `component`, identified by one of the component's nodes.

    Each iteration merges every node into the lowest-hash node in its neighbourhood and contracts
    the graph accordingly (Boegeholz, Brand and Todor, "In-database connected component analysis",
    2020). Even long chains shrink by a constant factor per iteration, and the edges of high-degree
    nodes are only aggregated, never collected. Each task first contracts its own edges in chunks of
    `edges_per_chunk`, like a map-side combiner.
    """
    both_directions = array(
        struct(col("src").alias("node"), col("dst").alias("other")),
        struct(col("dst").alias("node"), col("src").alias("other")),
    )
    contractions: list[Measured] = []
    while True:
        seed = lit(len(contractions))
        graph = measure(_contract_locally(edges, seed, edges_per_chunk))
        if contractions and not graph.count:
            break
        other_has_lower_hash = xxhash64(seed, "other") < xxhash64(seed, "node")
        representative = when(other_has_lower_hash, col("other")).otherwise(col("node"))
        representatives = measure(
            graph.rows.select(inline(both_directions))
            .groupBy("node")
            .agg(
                min_by(representative, xxhash64(seed, representative)).alias(
                    "component"
                )
            )
        )
        contractions.append(representatives)
        edges = (
            _relabel(
                _relabel(graph.rows, "src", representatives), "dst", representatives
            )
            .filter(col("src") != col("dst"))
            .select(
                least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
            )
            .distinct()
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = measure(_relabel(contraction.rows, "component", labels))
    return labels.rows


def _relabel(df: DataFrame, column: str, labels: Measured) -> DataFrame:
    """Replace the node ids in `column` with their labels, leaving unlabelled nodes unchanged."""
    joined_df = sized_join(df, labels.renamed(column, "_label"), column, "left")
    return joined_df.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _contract_locally(
    edges: DataFrame, seed: Column, edges_per_chunk: int
) -> DataFrame:
    """Replace each component within a chunk of edges with a star rooted at its lowest-hash node.

    The helpers are nested so they are pickled by value and executors don't need this package.
    """

    def build_star_edges(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = np.concatenate([chunk["src"].to_numpy(), chunk["dst"].to_numpy()])
        hashes = np.concatenate(
            [chunk["src_hash"].to_numpy(), chunk["dst_hash"].to_numpy()]
        )
        nodes, first_idx, node_idx = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_idx])
        src, dst = np.argsort(hash_order)[node_idx].reshape(2, -1)
        root = np.arange(len(nodes))
        while np.any(src != dst):
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while np.any(root != root[root]):
                root = root[root]
            src, dst = root[src], root[dst]
        return pa.record_batch(
            {"src": nodes[hash_order], "dst": nodes[hash_order][root]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            for offset in range(0, len(batch), edges_per_chunk):
                buffer.append(batch.slice(offset, edges_per_chunk))
                n_buffered += len(buffer[-1])
                if n_buffered >= edges_per_chunk:
                    yield build_star_edges(pa.Table.from_batches(buffer))
                    buffer, n_buffered = [], 0
        if buffer:
            yield build_star_edges(pa.Table.from_batches(buffer))

    hashed_df = edges.select(
        *(col(column).cast("long") for column in ("src", "dst")),
        *(
            xxhash64(seed, col(column).cast("long")).alias(f"{column}_hash")
            for column in ("src", "dst")
        ),
    )
    return hashed_df.mapInArrow(contract_partition, "src bigint, dst bigint")
