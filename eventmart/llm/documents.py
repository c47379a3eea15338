"""Read the documents table and join per-document results back to its rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, struct

from eventmart.llm.expressions import digest, text_or_empty
from eventmart.operators.skew import HotKeys
from eventmart.scratch import Measured, measure
from eventmart.session import session_conf

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Upstream shuffle files are no longer needed once a table is written to the shared directory.
_LOW_DISK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table `documents.parquet` in a folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*COLUMNS)


def materialize_with_metrics(df: DataFrame, **metrics: Column) -> Measured:
    """Materialize `df`, collect `metrics` during the write, and clean up its shuffle files."""
    with session_conf(df.sparkSession, _LOW_DISK_CONF):
        return measure(df, **metrics)


def text_key() -> Column:
    """Return a content hash of the text, treating null as empty."""
    return digest(text_or_empty()).alias("text_key")


def doc_key(content_key: Column | None = None) -> Column:
    """Build a document key from id and content, since ids may be null or duplicated."""
    id_bytes = coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    return concat(text_key() if content_key is None else content_key, id_bytes).alias(
        "doc_key"
    )


def join_doc_results(
    docs: DataFrame, results: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join `docs` with `results`, which must have at most one row per `doc_key`.

    Result columns are null for unmatched documents and replace input columns of the same name. Hot
    keys are spread over several tasks. Results are never broadcast, because they contain arrays
    whose in-memory size is not bounded by their compressed file size.
    """
    keyed = docs.select(doc_key() if key is None else key, struct("*").alias("_doc"))
    joined = HotKeys.find(keyed, "doc_key").join(keyed, results.hint("merge"), "left")
    result_cols = [name for name in results.columns if name != "doc_key"]
    doc_cols = [
        col("_doc")[name].alias(name) for name in docs.drop(*result_cols).columns
    ]
    return joined.select(*doc_cols, *result_cols)
