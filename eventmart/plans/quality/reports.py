"""Data quality report entry points that read from the configured tables."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators.sets import union_by_name
from eventmart.plans.quality.dictionaries import (
    LOOKUPS,
    check_keys,
    count_lookup_misses,
)
from eventmart.plans.quality.profile import profile_columns
from eventmart.sources.schemas import LOOKUP_SCHEMAS, LOG_SCHEMAS
from eventmart.warehouse import SettingsOrFolder, Warehouse


def log_quality_profile(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Count nulls, zero placeholders, distinct values and duplicate rows for each log column."""
    data = Warehouse(spark, settings)
    return profile_columns(dict(zip(LOG_SCHEMAS, data.read_all(*LOG_SCHEMAS))))


def dictionary_miss_audit(spark: SparkSession, settings: SettingsOrFolder) -> DataFrame:
    """Count silent fallbacks to the default per lookup. Raise on invalid dictionary keys."""
    data = Warehouse(spark, settings)
    check_keys(dict(zip(LOOKUP_SCHEMAS, data.read_all(*LOOKUP_SCHEMAS))))
    return union_by_name(
        *(
            count_lookup_misses(
                data.read(table), column, data.read(dictionary), f"{table}.{column}"
            )
            for table, column, dictionary in LOOKUPS
        )
    )
