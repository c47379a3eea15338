"""Load lookup tables (dictionaries) from batches that may have duplicate or conflicting keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from eventmart.operators.sets import union_by_name
from eventmart.operators.sized import sized_join
from eventmart.scratch import materialize, measure, working_tables
from eventmart.sinks.tables import Table
from eventmart.sources.schemas import BIGINT, LOOKUP_SCHEMAS, STRING, schema
from eventmart.warehouse import SettingsOrFolder, Warehouse

VERDICT_SCHEMA = schema(
    dictionary_name=STRING, key_id=BIGINT, n_delivered=BIGINT, verdict=STRING
)


@working_tables()
def refresh_dictionaries(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Overwrite the four lookup tables, enforcing unique keys to prevent join fan-out.

    A key is written once if all its source rows are identical. Rows with conflicting values or a
    null key go to `<dictionary>_quarantine`. Returns the stored validation result for each key.
    """
    warehouse = Warehouse(spark, settings)
    return load_dictionary_batches(
        warehouse, dict(zip(LOOKUP_SCHEMAS, warehouse.read_all(*LOOKUP_SCHEMAS)))
    )


def load_dictionary_batches(
    warehouse: Warehouse, batches: dict[str, DataFrame]
) -> DataFrame:
    """Validate and load DataFrames keyed by lookup table name. See `refresh_dictionaries`."""
    is_accepted = col("verdict") == "accepted"
    verdict_dfs = []
    for name, batch_df in batches.items():
        key_col, _ = LOOKUP_SCHEMAS[name].names
        validated_df = materialize(validate_keys(batch_df))
        rejected_keys = measure(validated_df.filter(~is_accepted).select(key_col))
        quarantine_table = Table(
            warehouse.spark,
            warehouse.target(f"{name}_quarantine"),
            LOOKUP_SCHEMAS[name],
        )
        quarantine_table.replace(
            union_by_name(
                sized_join(batch_df, rejected_keys, key_col, "left_semi"),
                batch_df.filter(isnull(key_col)),
            )
        )
        lookup_table = get_dictionary_table(warehouse, name)
        lookup_table.replace(validated_df.filter(is_accepted))
        warehouse.expose(lookup_table)
        verdict_dfs.append(
            validated_df.withColumns(
                {"dictionary_name": lit(name), "key_id": col(key_col)}
            )
        )
    report_table = Table(
        warehouse.spark, warehouse.target("dictionary_verdicts"), VERDICT_SCHEMA
    )
    report_table.replace(union_by_name(*verdict_dfs))
    return report_table.read()


def get_dictionary_table(warehouse: Warehouse, name: str) -> Table:
    """Return a stored lookup table. Other jobs read it through a source with format `stored`."""
    return Table(warehouse.spark, warehouse.target(name), LOOKUP_SCHEMAS[name])


def validate_keys(batch_df: DataFrame) -> DataFrame:
    """Return each key's value, `n_delivered` and `verdict`, using null-safe value comparison."""
    key_col, value_col = batch_df.columns
    all_or_none_null = count(value_col).isin(0, count("*"))
    is_valid = (
        isnotnull(key_col)
        & all_or_none_null
        & F.min(value_col).eqNullSafe(F.max(value_col))
    )
    return batch_df.groupBy(key_col).agg(
        count("*").alias("n_delivered"),
        when(is_valid, "accepted").otherwise("conflict").alias("verdict"),
        F.min(value_col).alias(value_col),
    )
