"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input directory. All but the
last return the five `documents` columns, recomputing `n_chars` if the text changes; other input
columns are dropped. The input may be empty, contain duplicate rows or have nulls in any column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from eventmart.llm.documents import COLUMNS, read_documents
from eventmart.llm.expressions import trimmed
from eventmart.llm.jaccard import drop_near_duplicates
from eventmart.llm.lines import drop_repeated_lines
from eventmart.llm.packing import tokenize_and_split, pack_pieces
from eventmart.llm.pii import fit_pii_detector, redact_pii
from eventmart.llm.pii_examples import generate_synthetic_examples
from eventmart.llm.quality import drop_low_quality
from eventmart.llm.queries import PACKING_TOKENIZER
from eventmart.llm.segments import get_vocabulary_path
from eventmart.scratch import materialize_and_clean_up


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, have no text, or come from a rejected source."""
    return drop_low_quality(docs.select(*COLUMNS))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long or frequent line sequences, keeping the first; drop emptied documents."""
    deduped_df = drop_repeated_lines(docs.select(*COLUMNS))
    return _recompute_n_chars(
        deduped_df.filter((col("n_lines_removed") == 0) | (trimmed("text") != ""))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (5-word shingles, Jaccard 0.8)."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders such as `[EMAIL]`. No documents are dropped."""
    return _recompute_n_chars(
        redact_pii(
            docs.select(*COLUMNS), fit_pii_detector(generate_synthetic_examples(spark))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token `ids` and position in a 2,048-token sequence."""
    return pack_pieces(tokenize_and_split(docs, get_vocabulary_path(PACKING_TOKENIZER)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet under `spark.checkpoint.dir` and deleted as soon
    as the next stage's output has been written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_documents(spark, sf_dir)
        _, stage = STAGES[num_stages - 1]
        return materialize_and_clean_up(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)
