"""Compute corpus-wide feature counts and return them to each block of texts.

A text has about as many features (shingles, anchors) as words, too many to shuffle one row each.
Instead, hashes are partitioned into *buckets*, each block sends one array per receiver, and replies
include only features that occur more than once. A feature is encoded as a 64-bit *slot*: its bucket
in the upper half, and 32 more bits of its hash in the lower half.
"""

import math
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eventmart.llm.arrays import to_list_array, parent_indices, flatten_list_array

_MAX_COUNT = 2**31 - 1


@dataclass(frozen=True)
class DirectCounter:
    """Sends counts directly from blocks to buckets, so only a slot's lower half is shuffled."""

    buckets: int
    schema: ClassVar[str] = (
        "sender int, receiver int, keys array<int>, counts array<int>"
    )

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to its slot."""
        bucket = ((hashes >> 32) * np.uint64(self.buckets)) >> 32
        return ((bucket << 32) | (hashes & 0xFFFFFFFF)).view(np.int64)

    def requests(self, sender: int, slots: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build requests from a sender's local counts. `slots` must be distinct and ascending."""
        return _build_messages(sender, slots >> 32, slots.astype(np.int32), counts)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Reply to each request with global counts for the slots that occur more than once."""
        return requests.groupBy("receiver").applyInArrow(_sum_counts, self.schema)

    def totals(self, slots: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Look up each slot's global count in a sender's replies, defaulting to 1."""
        repeated_slots = self._slots_in(replies)
        indices = pc.index_in(pa.array(slots), pa.array(repeated_slots)).fill_null(
            len(repeated_slots)
        )
        return np.append(flatten_list_array(replies["counts"])[0], np.int32(1))[
            indices.to_numpy()
        ]

    def _slots_in(self, messages: pa.Table) -> np.ndarray:
        keys, sizes = flatten_list_array(messages["keys"])
        buckets = np.repeat(np.asarray(messages["receiver"], np.int64), sizes)
        return buckets << 32 | keys.view(np.uint32)


class RelayedCounter(DirectCounter):
    """Computes the same counts with two-level aggregation, for corpora with very many blocks.

    There are as many buckets as blocks, so direct messages would shrink to one feature each, and a
    common feature would reach its bucket once from every block. A relay pre-aggregates counts from
    a range of blocks for a range of buckets. It holds about as many features as one block, and
    fan-in and fan-out are bounded by the square root of the number of blocks.
    """

    schema = "sender int, receiver int, keys array<long>, counts array<int>"

    def requests(self, sender: int, slots: np.ndarray, counts: np.ndarray) -> pa.Table:
        fan_out = math.isqrt(self.buckets - 1) + 1
        relays = sender // fan_out * fan_out + (slots >> 32) // fan_out
        return _build_messages(sender, relays, slots, counts)

    def answer(self, requests: DataFrame) -> DataFrame:
        direct_counter = DirectCounter(self.buckets)

        def forward_requests(relay_requests: pa.Table) -> pa.Table:
            slots, slot_indices = np.unique(
                self._slots_in(relay_requests), return_inverse=True
            )
            counts = np.bincount(
                slot_indices, flatten_list_array(relay_requests["counts"])[0]
            )
            return direct_counter.requests(
                relay_requests["receiver"][0].as_py(), slots, counts
            )

        def forward_replies(relay_requests: pa.Table, replies: pa.Table) -> pa.Table:
            return _build_replies(
                relay_requests,
                direct_counter.totals(self._slots_in(relay_requests), replies),
            )

        relays = requests.groupBy("receiver")
        replies = direct_counter.answer(
            relays.applyInArrow(forward_requests, direct_counter.schema)
        )
        return relays.cogroup(replies.groupBy("sender")).applyInArrow(
            forward_replies, self.schema
        )

    def _slots_in(self, messages: pa.Table) -> np.ndarray:
        return flatten_list_array(messages["keys"])[0]


def _build_messages(
    sender: int, receivers: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one row per receiver. `keys` must be sorted by receiver."""
    receivers, sizes = np.unique(receivers.astype(np.int32), return_counts=True)
    return pa.table(
        {
            "sender": np.full(len(receivers), sender, np.int32),
            "receiver": receivers,
            "keys": to_list_array(keys, sizes),
            "counts": to_list_array(_clip_to_int32(counts), sizes),
        }
    )


def _sum_counts(requests: pa.Table) -> pa.Table:
    key_indices = (
        pa.array(flatten_list_array(requests["keys"])[0])
        .dictionary_encode()
        .indices.to_numpy()
    )
    return _build_replies(
        requests,
        np.bincount(key_indices, flatten_list_array(requests["counts"])[0])[
            key_indices
        ],
    )


def _build_replies(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    keys, sizes = flatten_list_array(requests["keys"])
    is_repeated = totals > 1
    sizes = np.bincount(parent_indices(sizes)[is_repeated], minlength=len(sizes))
    return pa.table(
        {
            "sender": requests["sender"],
            "receiver": requests["receiver"],
            "keys": to_list_array(keys[is_repeated], sizes),
            "counts": to_list_array(_clip_to_int32(totals[is_repeated]), sizes),
        }
    )


def _clip_to_int32(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, _MAX_COUNT).astype(np.int32)
