"""Detect and redact PII by scoring candidate spans with gradient-boosted trees.

Strict base rules match well-formed email addresses, IPv4 addresses, card and phone numbers.
High-recall generators produce many more candidates, which the trees score on format and context.
Candidates are then filtered by a per-kind threshold calibrated on a holdout set. The trees are
trained with Spark ML and compiled to one SQL expression, so detection uses only built-in functions.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    element_at,
    exists,
    get,
    lead,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from eventmart.llm.documents import (
    join_doc_results,
    doc_key,
    materialize_with_metrics,
    text_key,
)
from eventmart.llm.expressions import let
from eventmart.llm.pii_candidates import (
    FEATURES,
    KINDS,
    generate_candidates,
    with_features,
)
from eventmart.scratch import working_tables

_HOLDOUT_MODULUS = 4
_TRAILING_CHAR_TOLERANCE = 2
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees as SQL expressions over `FEATURES`, with a score threshold per PII kind."""

    trees: tuple[str, ...]
    thresholds: Mapping[str, float]

    def score(self, spans: DataFrame) -> DataFrame:
        """Add the predicted probability as `score`. The input must have the feature columns."""
        margin = " + ".join(self.trees) or "0"
        return spans.selectExpr("*", f"1 / (1 + exp(-2 * ({margin}))) AS score")


def fit_pii_detector(
    examples: DataFrame,
    max_examples: int = 50_000,
    miss_cost: float = 2.0,
    n_trees: int = 16,
    depth: int = 5,
) -> PiiDetector:
    """Train on up to `max_examples` rows of `text` and labelled `spans` (`kind`, `start`, `end`).

    A candidate is positive if it matches a labelled span, allowing up to two extra trailing
    characters such as the punctuation after a password. A quarter of the texts are held out to
    choose the lowest-cost threshold for each kind, where a false negative costs `miss_cost` times
    as much as a false positive. A kind with no positive candidate in the holdout set uses only the
    base rules. If you have no labelled data, use `generate_synthetic_examples`.
    """
    with working_tables():
        keyed = examples.select(text_key().alias("doc_key"), "text", "spans")
        shuffled = keyed.dropDuplicates(["doc_key"]).orderBy("doc_key")
        sample = materialize_with_metrics(shuffled.limit(max_examples)).rows
        candidates = generate_candidates(sample, col("doc_key")).filter(~col("is_base"))
        is_positive = exists(
            "spans",
            lambda true_span: (true_span["kind"] == col("kind"))
            & (true_span["start"] == col("start"))
            & (col("end") - true_span["end"]).between(0, _TRAILING_CHAR_TOLERANCE),
        )
        labelled = materialize_with_metrics(
            with_features(
                candidates.join(sample.select("doc_key", "spans"), "doc_key")
            ).select(
                "kind",
                is_positive.eqNullSafe(True).cast("double").alias("label"),
                (pmod(xxhash64("doc_key"), lit(_HOLDOUT_MODULUS)) == 0).alias(
                    "held_out"
                ),
                *FEATURES,
            ),
            n_training=count_if(~col("held_out")),
        )
        if not labelled.figures["n_training"]:
            return PiiDetector((), {})
        rows = labelled.rows.coalesce(labelled.count // _EXAMPLES_PER_TASK + 1)
        trees = _fit_boosted_trees(
            materialize_with_metrics(rows.filter(~col("held_out"))).rows, n_trees, depth
        )
        scored = PiiDetector(trees, {}).score(rows.filter("held_out"))
        return PiiDetector(trees, _calibrate_thresholds(scored, miss_cost))


def find_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return `doc_id` and the PII `spans` found in the full text of each input row.

    Each span has `kind`, `start`, `end` (code points, end exclusive), `is_base` and `score`. Spans
    are sorted by start, then in `KINDS` order. Base rule spans are always included, even if they
    overlap; model spans are included unless contained in another span. Null or empty text has no
    spans. IDs may be null or duplicated, and other input columns are ignored.
    """
    joined = join_doc_results(
        docs.select("doc_id", doc_key()), _detect_spans(docs, detector), col("doc_key")
    )
    return joined.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`, keeping all rows and columns.

    Adds the span count as `n_redacted`, overwriting any column of that name. Null text stays null.
    """
    joined = join_doc_results(
        docs, _detect_spans(docs, detector).withColumnRenamed("spans", "n_redacted")
    )
    spans = col("n_redacted")
    return joined.withColumns(
        {
            "text": when(spans.isNull(), col("text")).otherwise(_redact_spans(spans)),
            "n_redacted": coalesce(array_size(spans), lit(0)),
        }
    )


def _detect_spans(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return the detected `spans` per `doc_key`, omitting documents with none."""
    scored = detector.score(with_features(generate_candidates(docs, doc_key())))
    is_base = col("is_base")
    kind_order = array_position(lit(list(KINDS)), col("kind")).cast("int")
    threshold = element_at(
        lit([detector.thresholds.get(k, 2.0) for k in KINDS]), kind_order
    )
    candidates = scored.select(
        "doc_key",
        "start",
        kind_order.alias("kind_order"),
        "end",
        "kind",
        "is_base",
        when(is_base, 1.0).otherwise(col("score")).alias("score"),
    )
    span_window = Window.partitionBy("doc_key").orderBy(
        "start", desc("end"), desc("is_base"), desc("score"), "kind_order"
    )
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sorted_spans = sort_array(collect_list(struct(*candidates.columns[1:])))
    return (
        materialize_with_metrics(candidates)
        .rows.filter(is_base | (col("score") >= threshold))
        .withColumn("is_new", col("end") > coalesce(prev_max_end, lit(0)))
        .filter(is_base | col("is_new"))
        .groupBy("doc_key")
        .agg(
            transform(sorted_spans, lambda span: span.dropFields("kind_order")).alias(
                "spans"
            )
        )
    )


def _redact_spans(spans: Column) -> Column:
    """Replace each range covered by spans with a placeholder, in time linear in the text length.

    With starts and ends sorted independently, no span covers the text between the n-th end and the
    next start.
    """

    def redact(characters: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return concat_ws("", F.slice(characters, start + 1, end - start))

        def redact_span(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(ends, index - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        trailing_text = slice_text(array_max(ends), size(characters))
        return concat_ws("", transform(spans, redact_span), trailing_text)

    return let(
        split("text", ""),
        lambda characters: let(
            sort_array(spans["end"]), lambda ends: redact(characters, ends)
        ),
    )


def _fit_boosted_trees(
    training: DataFrame, n_trees: int, depth: int
) -> tuple[str, ...]:
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=depth,
        stepSize=0.4,
        maxBins=64,
        checkpointInterval=-1,
        seed=1,
    )
    feature_vector = array_to_vector(array(*FEATURES)).alias("features")
    model = classifier.fit(training.select("label", feature_vector))
    return tuple(
        f"{weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights)
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of a Spark ML tree's `toDebugString` to a SQL expression."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (.+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"IF({list(FEATURES)[int(feature_index)]} <= {threshold}D, {left_sql}, {right_sql})"


def _calibrate_thresholds(holdout: DataFrame, miss_cost: float) -> dict[str, float]:
    """Return the threshold for each kind that maximizes the gain over selecting no candidates.

    Each threshold is the midpoint between two adjacent scores.
    """
    score_window = Window.partitionBy("kind").orderBy(desc("score"))
    utility = when(col("label") == 1, miss_cost).otherwise(-1.0)
    thresholds = (
        holdout.groupBy("kind", "score")
        .agg(F.sum(utility).alias("worth"))
        .select(
            "kind",
            F.sum("worth").over(score_window).alias("gain"),
            ((col("score") + lead("score", default=0.0).over(score_window)) / 2).alias(
                "cut"
            ),
        )
    )
    best = (
        thresholds.filter(col("gain") > 0)
        .groupBy("kind")
        .agg(F.max(struct("gain", "cut"))["cut"])
    )
    return dict(best.collect())
