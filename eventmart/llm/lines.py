"""Deduplicate runs of consecutive lines across a corpus using winnowing.

The minimum line hash in each sliding window is a fingerprint. Identical window-length runs select
the same line, so a join on fingerprints is guaranteed to match them (Schleimer, Wilkerson
and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003).

Winnowing gives no guarantee for runs shorter than the window, yet a single line can be a whole
paragraph. These shorter runs, called passages here, are therefore matched by their own digests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    reverse,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from eventmart.llm.documents import join_doc_results, doc_key, materialize_with_metrics
from eventmart.llm.expressions import WHITESPACE, digest, index_range, let, trimmed
from eventmart.llm.grouping import sharded_join, with_group_aggregates
from eventmart.scratch import materialize_and_clean_up


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 20, min_docs: int = 10
) -> DataFrame:
    """Remove duplicates of long or frequent runs of lines, keeping the first occurrence.

    A run is long if it has at least `min_lines` lines or at least `min_words` words, and frequent
    if it appears in at least `min_docs` documents. A single line also counts as a run.

    Occurrences are ordered by document id, then by position in the document. Duplicates are
    detected on the original input. Lines are split on `\\n` and trimmed before comparison. Blank
    lines are ignored when matching and are removed only if they fall inside a removed run.

    Returns all input rows and columns with the deduplicated `text` and `n_lines_removed`, which
    overwrites any existing column of that name. Null text stays null. Null ids sort last, and
    different texts with the same id are ordered by digest. Rows with the same id and text are
    treated as one document and get the same result.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")

    def find_duplicate_runs() -> DataFrame:
        winnowed_runs = _find_repeated_runs(
            materialize_with_metrics(_winnow_lines(docs, min_lines)).rows, min_lines
        )
        passages = materialize_with_metrics(
            _extract_passages(docs, min_lines - 1, min_words)
        ).rows
        all_runs = winnowed_runs.unionByName(
            _find_repeated_passages(passages, min_docs)
        )
        return all_runs.groupBy("doc_key").agg(
            collect_set(struct("first", "last")).alias("runs")
        )

    runs = materialize_and_clean_up(find_duplicate_runs)
    result_col = "n_lines_removed"
    docs_with_runs = join_doc_results(docs, runs.withColumnRenamed("runs", result_col))
    deduplicated = docs_with_runs.withColumn(
        result_col, when(isnotnull(result_col), _remove_line_runs(col(result_col)))
    )
    return deduplicated.withColumns(
        {
            "text": coalesce(col(result_col)["text"], "text"),
            result_col: coalesce(col(result_col)["n_removed"], lit(0)).cast("long"),
        }
    )


def _winnow_lines(docs: DataFrame, window: int) -> DataFrame:
    """Select the lines whose hash is the leftmost minimum of at least one window.

    `before` and `after` hold the other hashes in those windows, nearest first. `line` is the index
    among non-blank lines.
    """

    def build_candidate(hashes: Column, line_hash: Column, line: Column) -> Column:
        n_before = least(line, lit(window - 1))
        before = reverse(F.slice(hashes, line - n_before + 1, n_before))
        after = F.slice(hashes, line + 2, window - 1)
        return struct(
            line_hash.alias("fingerprint"),
            line.alias("line"),
            F.slice(
                before,
                1,
                _count_leading_true(transform(before, lambda h: h > line_hash)),
            ).alias("before"),
            F.slice(
                after,
                1,
                _count_leading_true(transform(after, lambda h: h >= line_hash)),
            ).alias("after"),
        )

    candidates = let(
        transform(_non_blank_lines(), lambda line: xxhash64(line)),
        lambda hashes: transform(
            hashes, lambda line_hash, line: build_candidate(hashes, line_hash, line)
        ),
    )
    row_id = monotonically_increasing_id().alias("row")
    return (
        docs.select("doc_id", doc_key(), row_id, candidates.alias("lines"))
        .select("doc_id", "doc_key", "row", inline_outer("lines"))
        .filter(F.size("before") + 1 + F.size("after") >= window)
    )


def _find_repeated_runs(fingerprints: DataFrame, window: int) -> DataFrame:
    """Return the `doc_key`, `first` and `last` line of runs covering all later copies of a window.

    Each fingerprint is joined only to its first occurrence, and the match is extended in both
    directions. Windows the match does not cover can only equal other uncovered windows, so those
    are matched in a second pass. Each window is paired with at most one other occurrence.
    """
    line = col("line")
    position = struct(isnull("doc_id").alias("unnamed"), "doc_id", "doc_key", "line")
    earliest_agg = (F.min, struct(position.alias("place"), "before", "after"))
    duplicates = with_group_aggregates(
        fingerprints, "fingerprint", ["row", "line"], earliest=earliest_agg
    ).filter(position != col("earliest.place"))
    match_lengths = {
        name: _count_leading_true(
            zip_with(side, f"earliest.{side}", lambda a, b: (a == b).eqNullSafe(True))
        )
        for name, side in (("up", "before"), ("down", "after"))
    }
    matches = materialize_with_metrics(
        duplicates.withColumns(match_lengths).drop("earliest")
    ).rows
    n_matched_before = col("up")
    n_matched_after = col("down")
    extended_runs = matches.filter(
        n_matched_before + 1 + n_matched_after >= window
    ).select(
        "doc_key",
        (line - n_matched_before).alias("first"),
        (line + n_matched_after).alias("last"),
    )

    n_before = col("above")
    n_after = window - 1 - n_before
    uncovered_windows = (
        matches.withColumn(
            "above", explode(sequence(window - 1 - F.size("after"), F.size("before")))
        )
        .filter((n_before > n_matched_before) | (n_after > n_matched_after))
        .withColumn(
            "window",
            concat(
                reverse(F.slice("before", 1, n_before)),
                array("fingerprint"),
                F.slice("after", 1, n_after),
            ),
        )
    )
    remaining_runs = (
        with_group_aggregates(
            uncovered_windows, "window", ["row", "line"], earliest=(F.min, position)
        )
        .filter(position != col("earliest"))
        .select(
            "doc_key", (line - n_before).alias("first"), (line + n_after).alias("last")
        )
    )
    return extended_runs.unionByName(remaining_runs)


def _extract_passages(docs: DataFrame, max_lines: int, min_words: int) -> DataFrame:
    """Hash every run of up to `max_lines` lines and flag those with at least `min_words` words."""

    def build_passage(text: Column, first: Column, size: Column) -> Column:
        # The limit stops the split once `min_words` words are found.
        words = split(text, f"[{WHITESPACE}]+", min_words)
        return struct(
            digest(text).alias("passage"),
            first.alias("first"),
            (first + size - 1).alias("last"),
            (F.size(words) >= min_words).alias("is_long"),
        )

    def build_passages_of_size(lines: Column, size: Column) -> Column:
        texts = transform(
            index_range(1, F.size(lines) - size + 1),
            lambda start: array_join(F.slice(lines, start, size), "\n"),
        )
        return transform(texts, lambda text, first: build_passage(text, first, size))

    passages = let(
        _non_blank_lines(),
        lambda lines: flatten(
            transform(
                index_range(1, max_lines), lambda n: build_passages_of_size(lines, n)
            )
        ),
    )
    row_id = monotonically_increasing_id().alias("row")
    return (
        docs.select("doc_id", doc_key(), row_id, passages.alias("passages"))
        .select("doc_id", "doc_key", "row", inline_outer("passages"))
        .filter(isnotnull("passage"))
    )


def _find_repeated_passages(passages: DataFrame, min_docs: int) -> DataFrame:
    """Return the `doc_key`, `first` and `last` line of later copies of long or frequent passages."""
    position = struct(isnull("doc_id").alias("unnamed"), "doc_id", "doc_key", "first")
    per_doc_stats = passages.groupBy("passage", "is_long", "doc_key").agg(
        F.min(position).alias("earliest"), count("*").alias("copies")
    )
    repeated = (
        per_doc_stats.groupBy("passage", "is_long")
        .agg(
            F.min("earliest").alias("earliest"),
            F.sum("copies").alias("copies"),
            count("*").alias("n_docs"),
        )
        .filter((col("copies") > 1) & (col("is_long") | (col("n_docs") >= min_docs)))
        .select("passage", "earliest")
    )
    # Both results are small, and materializing them frees the large upstream shuffles.
    occurrences = sharded_join(
        passages, materialize_with_metrics(repeated).rows, "passage", ["row", "first"]
    )
    return materialize_with_metrics(
        occurrences.filter(position != col("earliest")).select(
            "doc_key", "first", "last"
        )
    ).rows


def _non_blank_lines() -> Column:
    """Return the trimmed, non-blank lines of `text`."""
    return F.filter(transform(split("text", "\n"), trimmed), lambda line: line != "")


def _count_leading_true(flags: Column) -> Column:
    """Count the true values before the first false one."""
    return (array_position(array_append(flags, False), False) - 1).cast("int")


def _remove_line_runs(runs: Column) -> Column:
    """Remove `runs` from `text`, returning the remaining text and the number of lines removed."""

    def expand_runs(non_blank_indices: Column) -> Column:
        return flatten(
            transform(
                runs,
                lambda run: sequence(
                    non_blank_indices[run["first"]], non_blank_indices[run["last"]]
                ),
            )
        )

    def remove_lines(lines: Column) -> Column:
        indices = index_range(0, F.size(lines) - 1)
        non_blank_indices = F.filter(indices, lambda i: trimmed(lines[i]) != "")
        return let(
            array_except(indices, let(non_blank_indices, expand_runs)),
            lambda retained_indices: struct(
                array_join(transform(retained_indices, lambda i: lines[i]), "\n").alias(
                    "text"
                ),
                (F.size(lines) - F.size(retained_indices)).alias("n_removed"),
            ),
        )

    return let(split("text", "\n"), remove_lines)
