"""Detect licences by matching digests of their normalized text.

Copies of a licence differ in case, punctuation, line breaks, list markers, copyright lines and a
few spellings. Normalization removes these differences, so a hash join finds the copies and a
reworded text never matches the original. Only built-in Spark functions are used.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    from_json,
    inline,
    inline_outer,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
)

from eventmart.llm.documents import join_doc_results, doc_key, materialize_with_metrics
from eventmart.llm.expressions import digest, let, text_or_empty
from eventmart.llm.license_catalog import NOTICE_PREFIXES, license_names, license_texts
from eventmart.operators.sized import sized_join

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted")

# (variant, canonical) pairs for spellings that licence texts use interchangeably.
_SPELLING_VARIANTS = (
    ("&", "and"),
    ("acknowledgement", "acknowledgment"),
    ("analyse", "analyze"),
    ("artefact", "artifact"),
    ("authoris", "authoriz"),
    ("catalogue", "catalog"),
    ("centre", "center"),
    ("favour", "favor"),
    ("fulfill", "fulfil"),
    ("https", "http"),
    ("judgement", "judgment"),
    ("labour", "labor"),
    ("licenc", "licens"),
    ("merchantibility", "merchantability"),
    ("offence", "offense"),
    ("organis", "organiz"),
    ("owner", "holder"),
    ("programme", "program"),
    ("recognis", "recogniz"),
    ("utilis", "utiliz"),
    ("whilst", "while"),
)

_LINE_PREFIX = r"\n[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE = (
    r"(?:copyright\b[ \t:]*+(?:\(c\)|©|[0-9<\[{])|©|\(c\)[ \t]*+[0-9])[^\n]*+"
)
_RIGHTS_RESERVED = rf"(?:{_LINE_PREFIX}all rights reserved)?"
_LIST_MARKER = r"\(?[0-9a-z][.)][ \t]"
_IGNORED_TEXT = rf"{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}{_RIGHTS_RESERVED}|{_LIST_MARKER})"
_PUNCTUATION = r"[^a-z\n\p{L}\p{N}]++"


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, paragraphs and lines against a licence catalog.

    `catalog` has columns `license_id`, `category` and `text`, and defaults to `known_licenses`.
    Returns one row per input row with `doc_id`, all matched `license_ids`, and the `license_id`,
    `category` and `scope` (`text`, `paragraph` or `line`) of the most restrictive match. Categories
    not in `CATEGORIES` rank as most restrictive. Ties are broken by widest scope, then by smallest
    identifier.

    If nothing matches, as with null or empty text, `license_ids` is empty and the other match
    columns are null. Document ids may be null or duplicated. Other input columns are ignored.
    """
    catalog = known_licenses(docs.sparkSession) if catalog is None else catalog
    normalized_text = replace(normalize_license_text(col("text")), lit("\n"))
    license_digests = materialize_with_metrics(
        catalog.select("license_id", "category", normalized_text.alias("wording"))
        .select(
            "*",
            digest(col("wording")).alias("digest"),
            octet_length("wording").alias("n"),
        )
        .drop("wording")
        .distinct(),
        longest=F.max("n"),
    )
    segment_digests = _hash_text_segments(
        text_or_empty(), license_digests.figures["longest"] or 0
    ).alias("parts")
    segments = docs.select(doc_key(), segment_digests).select(
        "doc_key", inline_outer("parts")
    )
    category_rank = array_position(lit(list(reversed(CATEGORIES))), col("category"))
    scope_rank = array_position(lit(["text", "paragraph", "line"]), col("scope"))
    doc_matches = (
        sized_join(segments, license_digests, "digest")
        .groupBy("doc_key")
        .agg(
            sort_array(collect_set("license_id")).alias("license_ids"),
            F.min(
                struct(category_rank, scope_rank, "license_id", "category", "scope")
            ).alias("chief"),
        )
        .select(
            "doc_key",
            "license_ids",
            "chief.license_id",
            "chief.category",
            "chief.scope",
        )
    )
    results = join_doc_results(
        docs.select("doc_id", doc_key()), doc_matches, col("doc_key")
    ).drop("doc_key")
    return results.withColumn("license_ids", coalesce("license_ids", array()))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licence texts and notices.

    To extend the catalog, union the result with your own rows, such as the SPDX list.
    """

    def to_dataframe(rows: list[tuple[str, str, str]]) -> DataFrame:
        records = json.dumps(
            [dict(zip(("license_id", "category", "text"), row)) for row in rows]
        )
        schema = "array<struct<license_id: string, category: string, text: string>>"
        return spark.range(1, numPartitions=1).select(
            inline(from_json(lit(records), schema))
        )

    names_with_prefixes = to_dataframe(license_names()).withColumn(
        "opening", explode(lit(list(NOTICE_PREFIXES)))
    )
    notices = names_with_prefixes.withColumn(
        "text", concat_ws(" ", "opening", "text")
    ).drop("opening")
    return to_dataframe(license_texts()).unionByName(notices)


def normalize_license_text(text: Column) -> Column:
    """Lowercase the text, standardize spelling, and keep only letters, digits and newlines."""
    cleaned = regexp_replace(concat(lit("\n"), lower(text)), _IGNORED_TEXT, "\n")
    standardized = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), _SPELLING_VARIANTS, cleaned
    )
    return regexp_replace(standardized, _PUNCTUATION, "")


def _hash_text_segments(text: Column, max_bytes: int) -> Column:
    """Return the `scope` and `digest` of the normalized text and each paragraph and line.

    Skips empty segments and those longer than `max_bytes`, the size of the longest known licence.
    """

    def hash_segments(scope: str, segments: Column) -> Column:
        return transform(
            F.filter(
                segments, lambda segment: octet_length(segment).between(1, max_bytes)
            ),
            lambda segment: struct(
                lit(scope).alias("scope"), digest(segment).alias("digest")
            ),
        )

    def remove_newlines(segment: Column) -> Column:
        return array_join(split(segment, "\n"), "")

    def hash_all_scopes(normalized: Column) -> Column:
        blocks = transform(
            split(normalized, "\n\n"), lambda block: btrim(block, lit("\n"))
        )
        paragraphs = F.filter(blocks, lambda block: block.contains("\n"))
        return concat(
            hash_segments("text", array(remove_newlines(normalized))),
            hash_segments("paragraph", transform(paragraphs, remove_newlines)),
            hash_segments("line", split(normalized, "\n")),
        )

    return let(normalize_license_text(text), hash_all_scopes)
