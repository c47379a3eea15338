"""Partition distinct texts into blocks and process each with corpus-wide feature counts."""

import math
from collections.abc import Callable, Iterator
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, octet_length

from eventmart.llm.counting import DirectCounter, RelayedCounter
from eventmart.llm.documents import materialize_with_metrics, text_key
from eventmart.llm.expressions import text_or_empty
from eventmart.llm.grouping import shard_of, sharded_join

BLOCK_BYTES = "spark.eventmart.llm.blockBytes"
MAX_DIRECT_BLOCKS = "spark.eventmart.llm.maxDirectBlocks"

_DEFAULT_BLOCK_BYTES = 8 << 20
_DEFAULT_MAX_DIRECT_BLOCKS = 16_384


class HasHashes(Protocol):
    """Features extracted from a block, which must include one 64-bit hash per occurrence."""

    hashes: np.ndarray


Features = TypeVar("Features", bound=HasHashes)


class TextBlocks:
    """Partitions distinct texts into blocks of bounded size, based only on a content hash.

    `rows` has `doc_id`, `text_key`, `n_bytes` and a unique `row` number for every input row.
    """

    def __init__(self, docs: DataFrame) -> None:
        spark = docs.sparkSession
        indexed_docs = docs.select(
            "doc_id",
            text_key(),
            octet_length(text_or_empty()).alias("n_bytes"),
            monotonically_increasing_id().alias("row"),
        )
        materialized = materialize_with_metrics(indexed_docs, n_bytes=F.sum("n_bytes"))
        block_bytes = int(spark.conf.get(BLOCK_BYTES, str(_DEFAULT_BLOCK_BYTES)))
        min_blocks = math.ceil((materialized.figures["n_bytes"] or 0) / block_bytes)
        n_blocks = max(min_blocks, spark.sparkContext.defaultParallelism)
        max_direct = int(
            spark.conf.get(MAX_DIRECT_BLOCKS, str(_DEFAULT_MAX_DIRECT_BLOCKS))
        )
        self.rows = materialized.rows
        self._counting = (
            DirectCounter(n_blocks)
            if n_blocks <= max_direct
            else RelayedCounter(n_blocks)
        )
        self._texts = (
            docs.select(text_key(), text_or_empty().alias("text"))
            .mapInArrow(_deduplicate_batches, "text_key binary, text string")
            .withColumn("block", shard_of(n_blocks, "text_key"))
            .repartition("block")
            .distinct()
        )

    def map_with_counts(
        self,
        extract_features: Callable[[pa.Array], Features],
        process_block: Callable[[pa.Table, Features, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call `process_block` with each block, its features and their global counts.

        Counts cover all distinct texts and are never underestimated. About one in 3,000 is
        overestimated because of collisions between the truncated hashes that are shuffled.
        """
        counter = self._counting

        def request_counts(block: pa.Table) -> pa.Table:
            features = extract_features(block["text"].combine_chunks())
            slots, counts = np.unique(
                counter.slots(features.hashes), return_counts=True
            )
            return counter.requests(block["block"][0].as_py(), slots, counts)

        def apply_counts(block: pa.Table, replies: pa.Table) -> pa.Table:
            features = extract_features(block["text"].combine_chunks())
            totals = counter.totals(counter.slots(features.hashes), replies)
            return process_block(block, features, totals)

        blocks = self._texts.groupBy("block")
        replies = counter.answer(blocks.applyInArrow(request_counts, counter.schema))
        return blocks.cogroup(replies.groupBy("sender")).applyInArrow(
            apply_counts, schema
        )

    def per_row(self, text_results: DataFrame) -> DataFrame:
        """Join per-text results back to the input rows on `text_key`."""
        return sharded_join(self.rows, text_results, "text_key", ["row"])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by `text_key` so that a frequent text does not skew its block."""
    for batch in batches:
        keys = batch["text_key"]
        yield batch.take(pc.index_in(pc.unique(keys), keys))
