"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its typical n-grams. All use the same hash functions and are
stored side by side, one bit per language in each slot, so the AND of an n-gram's slots is the set
of languages that contain it. The predicted language is the one that matches the most n-grams of a
text, after correcting for its filter's false positive rate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, make_valid_utf8

from eventmart.llm.arrays import (
    to_code_points,
    hash_ngrams,
    iter_chunks,
    parent_indices,
    ranges,
)
from eventmart.llm.documents import materialize_with_metrics
from eventmart.llm.expressions import text_or_empty
from eventmart.operators.sized import sized_join
from eventmart.scratch import working_tables

UNDETERMINED = "und"

# Odd multipliers, one for each hash function of the filters.
_HASH_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)
_SLOTS_PER_NGRAM = 8
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageBloomFilter:
    """Bloom filters for all `languages`, in descending order of training data size.

    Row r of `slices` has the bits of languages 8r to 8r + 7, one byte per slot.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filter(
    labelled_docs: DataFrame,
    orders: tuple[int, ...] = (2, 4),
    min_frequency: float = 5e-6,
    min_ratio: float = 0.25,
    max_bytes: int = 64 << 20,
) -> LanguageBloomFilter:
    """Fit the Bloom filters on the full `text` of every row with a non-null `lang`.

    In a large corpus, quotes and label noise put nearly every n-gram in every language. A language
    therefore keeps only n-grams whose relative frequency is at least `min_frequency` and at least
    `min_ratio` times their highest in any language. The filters take at most `max_bytes`; with very
    many languages their false positive rates rise, which scoring corrects for.
    """
    texts = labelled_docs.filter(isnotnull("lang")).select("lang", _valid_utf8_text())
    partial_counts = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, orders), "lang string, gram int, n long"
    )
    with working_tables():
        counts = materialize_with_metrics(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        ).rows
        totals = materialize_with_metrics(
            counts.groupBy("lang").agg(F.sum("n").alias("total"))
        )
        n_slices = math.ceil(totals.count / 8)
        target_bits = math.ceil(math.log2(_SLOTS_PER_NGRAM / min_frequency))
        slot_bits = max(
            min(target_bits, int(math.log2(max_bytes / max(n_slices, 1)))), 3
        )

        frequency = col("n") / col("total")
        filters = (
            sized_join(counts, totals, "lang")
            .filter(frequency >= min_frequency)
            .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
            .filter(frequency >= min_ratio * col("highest"))
            .select("lang", "gram")
            .groupBy("lang")
            .applyInArrow(
                lambda ngrams: _build_bloom_filter(ngrams, slot_bits),
                "lang string, bits binary",
            )
        )
        bits_by_language = dict(filters.collect())
        sorted_totals = sorted(
            totals.rows.collect(), key=lambda row: (-row.total, row.lang)
        )

    languages = tuple(row.lang for row in sorted_totals)
    slices = np.zeros((n_slices, 1 << slot_bits), np.uint8)
    rates = np.zeros(len(languages))
    for index, language in enumerate(languages):
        if language in bits_by_language:
            slots = np.unpackbits(np.frombuffer(bits_by_language[language], np.uint8))
            slices[index // 8] |= slots << (index % 8)
            rates[index] = slots.mean() ** len(_HASH_MULTIPLIERS)
    return LanguageBloomFilter(languages, orders, slices, rates)


def identify_language(docs: DataFrame, model: LanguageBloomFilter) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (the fraction of n-grams matched) per input row.

    Predictions depend only on the text. Ties go to the language with more training data. A text
    that is null or has no letters is `und` with score 0, as is every text if the model is empty.
    Ids may be null or duplicated, and other input columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = LanguageBloomFilter(**broadcast_model.value)
        labels = pa.array([UNDETERMINED, *filters.languages])
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            scores = _score_languages(chunk["text"], filters)
            best_index = scores.argmax(axis=1)
            best_score = scores.max(axis=1).clip(0, 1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "lang_pred": labels.take(best_index),
                    "score": best_score,
                }
            )

    texts = docs.select(col("doc_id").cast("long"), _valid_utf8_text())
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _extract_ngrams(
    texts: pa.Array, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the n-gram hashes of all texts and the n-gram count per text.

    Letters are lowercased. Text boundaries and runs of non-letters collapse to a single separator.
    """
    codes, offsets = to_code_points([f" {text} " for text in texts.to_pylist()])
    lowercase_map = np.zeros(codes.max() + 1, np.uint32)
    lowercase_map[codes] = 1
    for code in np.flatnonzero(lowercase_map).tolist():
        lowercase_map[code] = ord(chr(code).lower()[0]) if chr(code).isalpha() else 0
    codes = lowercase_map[codes]
    keep_mask = np.append(True, (codes[1:] | codes[:-1]) > 0)
    keep_mask[offsets[:-1]] = True
    sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    codes, ends = codes[keep_mask], np.cumsum(sizes)
    for order in orders:
        counts = np.maximum(sizes - order + 1, 0) * (sizes > 1)
        is_valid_start = np.ones(len(codes), bool)
        is_valid_start[ranges(ends - sizes + counts, sizes - counts)] = False
        hashes = hash_ngrams(codes, order)
        yield hashes[is_valid_start[: len(hashes)]], counts


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    """Count each language's n-grams per chunk; Spark combines them map-side before the shuffle."""
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for chunk in iter_chunks(
                [batch.filter(pc.equal(batch["lang"], language))], _CHUNK_BYTES
            ):
                hashes = np.concatenate(
                    [
                        order_hashes
                        for order_hashes, _ in _extract_ngrams(chunk["text"], orders)
                    ]
                )
                ngrams, counts = np.unique(hashes.view(np.int32), return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    return [
        (ngrams * np.uint32(multiplier)) >> (32 - slot_bits)
        for multiplier in _HASH_MULTIPLIERS
    ]


def _build_bloom_filter(profile: pa.Table, slot_bits: int) -> pa.Table:
    bits = np.zeros(1 << slot_bits, bool)
    bits[
        np.concatenate(
            _hash_to_slots(profile["gram"].to_numpy().view(np.uint32), slot_bits)
        )
    ] = True
    return pa.table(
        {"lang": profile["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
    )


def _score_languages(texts: pa.Array, model: LanguageBloomFilter) -> np.ndarray:
    """Return one row per text: a column for `und`, then each language's corrected hit rate."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    slot_bits = model.slices.shape[1].bit_length() - 1
    hits = np.zeros((len(texts), len(model.slices), 8))
    total = np.zeros((len(texts), 1))
    for ngrams, counts in _extract_ngrams(texts, model.orders):
        slots, text_offsets = (
            _hash_to_slots(ngrams, slot_bits),
            parent_indices(counts) << 8,
        )
        total[:, 0] += counts
        for index, bit_slice in enumerate(model.slices):
            masks = np.bitwise_and.reduce([bit_slice.take(slot) for slot in slots])
            mask_counts = np.bincount(
                text_offsets | masks, minlength=len(texts) << 8
            ).reshape(-1, 256)
            hits[:, index] += mask_counts @ byte_to_bits

    fp_rates = model.false_positive_rates
    hit_rates = hits.reshape(len(texts), -1)[:, : len(fp_rates)] / np.maximum(total, 1)
    scores = np.maximum(hit_rates - fp_rates, 0) / np.maximum(1 - fp_rates, 1e-9)
    return np.hstack([np.where(total > 0, -1.0, 0.0), scores])
