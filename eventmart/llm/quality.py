"""Rule-based quality filtering for documents and their source hosts.

A host is rejected entirely if most of its pages fail a rule. Raw failure rates would reject a small
host because of one bad page, so each rate is smoothed towards a beta prior fitted across all hosts
(empirical Bayes shrinkage). Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from eventmart.llm.documents import (
    join_doc_results,
    doc_key,
    materialize_with_metrics,
    text_key,
)
from eventmart.llm.expressions import (
    WORD_PATTERN,
    digest,
    index_range,
    let,
    text_or_empty,
    trimmed,
)
from eventmart.operators.sized import sized_join
from eventmart.scratch import materialize_and_clean_up

RULES = ("too_short", "repetitive", "symbols", "duplicate_lines", "word_length")
BASE_RULES = RULES[:2]

_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 8
_LEAST_PRIOR_DOCS, _MOST_PRIOR_DOCS = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document-level and host-level quality thresholds."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5

    def broken(self) -> Column:
        """Return the names of the failed rules, given a row with the `text_signals` columns."""
        n_words = col("n_words")
        word_chars = col("word_chars")
        min_length, max_length = self.mean_word_length
        conditions = (
            n_words < self.min_words,
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words,
            100 * col("n_symbols") > self.max_symbol_percent * word_chars,
            100 * col("n_dup_lines") > self.max_duplicate_line_percent * col("n_lines"),
            ~word_chars.between(min_length * n_words, max_length * n_words),
        )
        return array_compact(
            array(*(when(failed, rule) for rule, failed in zip(RULES, conditions)))
        )


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), origin: str = "source"
) -> DataFrame:
    """Evaluate each document on its text and on its host, parsed from the `origin` column.

    Returns one row per input row with `doc_id`, `doc_key`, `host`, the `text_signals` counts,
    `failed_rules`, `base_failed` (too short or repetitive), `host_failure_rate`, `host_rejected`
    and `kept`. A document is kept if it passes every rule and its host is not rejected.

    Null text has no words and fails. A document without a host is evaluated on its text alone.
    Duplicate rows are counted separately, IDs may be null, and other input columns are ignored.
    """
    signals = docs.select(
        "doc_id",
        _doc_origin_key(origin),
        extract_host(col(origin)).alias("host"),
        inline(array(text_signals(text_or_empty()))),
    )
    doc_results = materialize_with_metrics(
        signals.withColumn("failed_rules", rules.broken())
    ).rows
    hosts = assess_hosts(doc_results, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    host_rejected = coalesce("host_rejected", lit(False))
    return sized_join(
        doc_results, materialize_with_metrics(hosts), "host", "left"
    ).withColumns(
        {
            "base_failed": arrays_overlap("failed_rules", lit(list(BASE_RULES))),
            "host_rejected": host_rejected,
            "kept": (size("failed_rules") == 0) & ~host_rejected,
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), origin: str = "source"
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns except any named `_rejected`."""

    def get_rejected_keys() -> DataFrame:
        failed = assess_quality(docs, rules, origin).filter(~col("kept"))
        return failed.select("doc_key", lit(True).alias("_rejected")).distinct()

    flagged = join_doc_results(
        docs, materialize_and_clean_up(get_rejected_keys), _doc_origin_key(origin)
    )
    return flagged.filter(isnull("_rejected")).drop("_rejected")


def assess_hosts(
    doc_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate `failed_rules` by `host` into smoothed failure rates and a rejection flag.

    `host_failure_rate` is the rate of failing any rule and determines rejection. The `<rule>_rate`
    columns give the rate for each rule.
    """
    failures = {f"{rule}_rate": array_contains("failed_rules", rule) for rule in RULES}
    failures["host_failure_rate"] = size("failed_rules") > 0
    counts = (count_if(failed).alias(name) for name, failed in failures.items())
    by_host = doc_results.filter(isnotnull("host")).groupBy("host")
    hosts = materialize_with_metrics(
        by_host.agg(F.count("*").alias("n_docs"), *counts)
    ).rows
    moments = hosts.agg(
        *(_failure_moments(col(name)).alias(name) for name in failures)
    ).first()

    def smooth_rate(name: str) -> Column:
        prior_mean, prior_strength = _estimate_beta_prior(moments[name])
        return (col(name) + prior_mean * prior_strength) / (
            col("n_docs") + prior_strength
        )

    return hosts.withColumns({name: smooth_rate(name) for name in failures}).withColumn(
        "host_rejected", col("host_failure_rate") > rules.max_host_failure_rate
    )


def extract_host(origin: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, without `www.`; null if there is none."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    return nullif(regexp_extract(lower(trimmed(origin)), pattern, 1), lit(""))


def text_signals(text: Column) -> Column:
    """Return a struct of quality signals for the full text, splitting words on ASCII whitespace.

    `word_chars` counts code points in words. `n_lines` counts non-blank lines, and `n_dup_lines`
    those that duplicate an earlier line. `n_repeat_words` counts words in a repeated 8-gram.
    """

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_word_ngrams(words), _count_repeated_words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: trimmed(line) != "")
    return let(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: let(non_blank_lines, lambda lines: build_signals(words, lines)),
    )


def _doc_origin_key(origin: str) -> Column:
    return doc_key(concat(text_key(), digest(text_or_empty(origin))))


def _word_ngrams(words: Column) -> Column:
    starts = index_range(1, size(words) - _REPEAT_WINDOW + 1)
    return transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, skipping the sort if there are no repeats."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                *(get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    indexed_ngrams = transform(
        windows, lambda w, start: struct(w.alias("words"), start.alias("start"))
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        let(
            let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)


def _failure_moments(n_failed: Column) -> Column:
    n_docs = col("n_docs").cast("double")
    return struct(
        F.count("*").alias("hosts"),
        F.sum(n_docs).alias("docs"),
        F.sum(n_docs * n_docs).alias("docs_squared"),
        F.sum(n_failed).alias("failed"),
        F.sum(n_failed / n_docs * n_failed).alias("rates_squared"),
    )


def _estimate_beta_prior(moments: Row) -> tuple[float, float]:
    """Estimate the prior mean and strength (in documents) by the beta-binomial method of moments.

    More overdispersion across hosts gives a weaker prior (Kleinman, "Proportions with extraneous
    variance", 1973). The strength is clamped so that a single page never determines the result and
    a large host's own data always outweighs the prior.
    """
    if not moments.hosts:
        return 0.0, _MOST_PRIOR_DOCS
    mean = moments.failed / moments.docs
    variance = mean * (1 - mean)
    excess_variation = (
        moments.rates_squared - moments.failed * mean - variance * (moments.hosts - 1)
    )
    max_excess = variance * (
        moments.docs - moments.docs_squared / moments.docs - moments.hosts + 1
    )
    if excess_variation <= 0 or max_excess <= 0:
        return mean, _MOST_PRIOR_DOCS
    return mean, min(
        max(max_excess / excess_variation - 1, _LEAST_PRIOR_DOCS), _MOST_PRIOR_DOCS
    )
