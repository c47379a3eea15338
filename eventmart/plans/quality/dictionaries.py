"""Key validation and lookup miss metrics for dictionaries (lookup tables)."""

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from eventmart.functions.aggregates import total, sum_if
from eventmart.operators.joins import lookup
from eventmart.operators.sets import union_by_name
from eventmart.warehouse import Warehouse

# All lookups, as (source table, join key column, dictionary).
LOOKUPS = (
    ("item_locations", "mx", "storage_places"),
    ("turnstile", "employee_id", "employees"),
    ("operations", "employee_id", "employees"),
    ("operations", "prodtype_id", "prod_types"),
    ("employees", "department_id", "departments"),
    ("departments", "parent_department_id", "departments"),
)


class DictionaryError(ValueError):
    """A dictionary has null or duplicate keys, so lookups would drop or duplicate rows."""


def check_keys(dictionaries: Mapping[str, DataFrame]) -> None:
    """Raise `DictionaryError` if any keys are null or duplicated, listing each invalid table."""
    keys = union_by_name(
        *(
            dictionary.select(lit(name).alias("dictionary"), dictionary[0].alias("key"))
            for name, dictionary in dictionaries.items()
        )
    )
    violations = (
        keys.groupBy("dictionary", "key")
        .count()
        .filter(col("key").isNull() | (col("count") > 1))
        .groupBy("dictionary")
        .agg(count("*").alias("keys"), F.min("key").alias("example"))
        .take(len(dictionaries))
    )
    if violations:
        raise DictionaryError(
            "; ".join(
                f"dictionary {name} has {key_count} null or repeated keys, such as {example}"
                for name, key_count, example in sorted(violations)
            )
        )


@contextmanager
def checking_keys(data: Warehouse, *dictionaries: str) -> Iterator[None]:
    """Run `check_keys` in a background thread and raise any error when the block completes."""
    check = inheritable_thread_target(data.spark)(check_keys)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(check, {name: data.read(name) for name in dictionaries})
        yield
        future.result()


def count_lookup_rows(
    df: DataFrame, column: str, dictionary: DataFrame, name: str
) -> DataFrame:
    """Validate the dictionary's keys, then count lookup result rows per `key_id`."""
    check_keys({name: dictionary})
    joined = lookup(
        df.select(col(column).alias("key_id")), dictionary, "key_id", "attribute_id"
    )
    return joined.groupBy("key_id", "attribute_id").agg(count("*").alias("n_lookups"))


def count_lookup_misses(
    df: DataFrame, column: str, dictionary: DataFrame, label: str
) -> DataFrame:
    """Return one row counting a column's nonzero values, lookup misses and null attributes."""
    value_counts = (
        df.filter(col(column) != 0).groupBy(col(column).alias("value")).count()
    )
    joined = value_counts.join(
        dictionary.toDF("key", "attribute"), col("value") == col("key"), "left"
    )
    is_unmatched = col("key").isNull()
    return joined.agg(
        lit(label).alias("source_column"),
        total("count").alias("n_rows"),
        sum_if(is_unmatched, "count").alias("missed_rows"),
        count_if(is_unmatched).alias("missed_keys"),
        sum_if(~is_unmatched & col("attribute").isNull(), "count").alias(
            "null_attribute_rows"
        ),
    )
