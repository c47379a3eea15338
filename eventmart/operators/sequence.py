"""Skew-resistant ordered window functions that split hot keys across tasks.

`Window.partitionBy(key).orderBy(time)` sends all rows of a key to one task, and the logs have keys
that hold a large share of all rows: a service barcode, a sorter's account, a guest badge. A
`Sequencer` range-partitions such keys into slices of similar size and runs the window per slice.
The carry-over from other slices, such as the preceding value or the running sum, is one row per
slice, derived from the window's own shuffle and joined back. A log is therefore read twice: for
the sample and for the shuffle. Without hot keys the plan is a regular window.
"""

import itertools
import operator
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    spark_partition_id,
    split,
    struct,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    LongType,
    NumericType,
    StructType,
    TimestampType,
)

from eventmart.functions.ids import null_to_zero
from eventmart.operators.sets import expand_copies, union_by_name
from eventmart.operators.skew import HotKeys, key_hash, sample_hot_rows
from eventmart.scratch import measure

_MIN_LONG = -(2**63)
_CARRY_COL = "_carried"
_MAX_BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class _Windows:
    ordered: WindowSpec
    before: WindowSpec
    after: WindowSpec
    overall: WindowSpec

    @classmethod
    def over(
        cls, partition_by: Sequence[str], order_by: Sequence[Column], ties: bool
    ) -> "_Windows":
        def with_preceding_frame(window: WindowSpec) -> WindowSpec:
            between = window.rangeBetween if ties else window.rowsBetween
            return between(Window.unboundedPreceding, -1)

        # A shrinking window frame takes quadratic time, so "after" reverses the sort order instead.
        ascending = Window.partitionBy(*partition_by).orderBy(*order_by)
        descending = Window.partitionBy(*partition_by).orderBy(
            *(column.desc() for column in order_by)
        )
        overall = ascending.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return cls(
            ascending,
            with_preceding_frame(ascending),
            with_preceding_frame(descending),
            overall,
        )


@dataclass(frozen=True)
class WindowExpr:
    """A window expression that can be evaluated across slices. Built by the functions below.

    Attributes:
        value: The input expression.
        window: Applies the window function to either row values or slice summaries.
        summary: Aggregates a slice's values into one, given each row's sort key.
        merge: Combines a row's result within its slice with the carry-over from other slices.
    """

    value: Column
    window: Callable[[Column, _Windows], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def lag(value: Column) -> WindowExpr:
    """Return the previous row's value, null for the first row. Wrap nullable values in a struct."""
    return WindowExpr(value, lambda v, w: F.lag(v).over(w.ordered), max_by, coalesce)


def lead(value: Column) -> WindowExpr:
    """Return the next row's value, null for the last row. Wrap nullable values in a struct."""
    return WindowExpr(value, lambda v, w: F.lead(v).over(w.ordered), min_by, coalesce)


def max_before(value: Column) -> WindowExpr:
    """Return the maximum over preceding rows."""
    return WindowExpr(
        value, lambda v, w: F.max(v).over(w.before), lambda v, _: F.max(v), greatest
    )


def min_after(value: Column) -> WindowExpr:
    """Return the minimum over following rows."""
    return WindowExpr(
        value, lambda v, w: F.min(v).over(w.after), lambda v, _: F.min(v), least
    )


def partition_max(value: Column) -> WindowExpr:
    """Return the maximum over all rows of the key."""
    return WindowExpr(
        value, lambda v, w: F.max(v).over(w.overall), lambda v, _: F.max(v), greatest
    )


def sum_preceding(value: Column) -> WindowExpr:
    """Return the sum over preceding rows, or 0 if there are none."""
    return WindowExpr(
        value,
        lambda v, w: null_to_zero(F.sum(v).over(w.before)),
        lambda v, _: F.sum(v),
        lambda local_sum, carry_sum: null_to_zero(local_sum) + null_to_zero(carry_sum),
    )


def partition_sum(value: Column) -> WindowExpr:
    """Return the sum over all rows of the key."""
    return WindowExpr(
        value,
        lambda v, w: F.sum(v).over(w.overall),
        lambda v, _: F.sum(v),
        lambda local_sum, total_sum: coalesce(total_sum, local_sum),
    )


def to_sortable_long(df: DataFrame, column: str) -> Column:
    """Convert a timestamp, date or integer column to a long, preserving sort order."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        return unix_micros(column)
    if isinstance(data_type, DateType):
        return unix_date(column).cast("long")
    if isinstance(data_type, LongType):
        return col(column)
    if isinstance(data_type, IntegralType):
        return col(column).cast("long")
    raise TypeError(f"cannot sequence by {column}, which is {data_type.simpleString()}")


@dataclass(frozen=True)
class Sequencer:
    """Evaluates window expressions partitioned by key and ordered by one column.

    Successive calls on one sequencer reuse the same shuffle. To allow this, their results may
    include `slice_column`, so finish with a `select`.

    Attributes:
        cuts: Slice boundaries for hot keys, as sorted `(key hash, order value)` pairs.
        tied_slices: The slices that consist of one very frequent order value.
        variants: Additional partition columns that subdivide each key.
        null_is_key: Whether null is treated as a key value like any other.
    """

    keys: tuple[str, ...]
    order: str
    cuts: tuple[tuple[int, int], ...] = ()
    tied_slices: tuple[int, ...] = ()
    variants: tuple[str, ...] = ()
    null_is_key: bool = True
    slice_column: str = field(default_factory=lambda: f"_slice_{uuid.uuid4().hex[:8]}")

    @classmethod
    def fit(cls, df: DataFrame, keys: Sequence[str], order_col: str) -> "Sequencer":
        """Choose slice boundaries by sampling `df`. With no keys, all rows form one sequence."""
        sample = sample_hot_rows(df, keys, _nulls_first_sort_key(df, order_col))
        bound_counts: Counter[tuple[int, int]] = Counter()
        for _, rows in itertools.groupby(sorted(sample.rows), key=lambda row: row[0]):
            bound_counts.update(list(rows)[:: sample.per_slice])
        tied_bounds = {bound for bound, count in bound_counts.items() if count > 1}
        bounds = sorted(
            {*bound_counts, *((key, value + 1) for key, value in tied_bounds)}
        )
        tied_slices = (
            slice_id
            for slice_id, bound in enumerate(bounds, start=1)
            if bound in tied_bounds
        )
        return cls(tuple(keys), order_col, tuple(bounds), tuple(tied_slices))

    @property
    def hot_keys(self) -> HotKeys:
        """The detected hot keys, for reuse in a downstream join."""
        slice_counts = Counter(key for key, _ in self.cuts)
        return HotKeys(
            self.keys, tuple(slice_counts), max(slice_counts.values(), default=1)
        )

    def within(self, *variants: str) -> "Sequencer":
        """Return a copy that also partitions by the given columns of low, fixed cardinality."""
        return replace(self, variants=variants)

    def ignoring_null_keys(self) -> "Sequencer":
        """Return a copy for inputs whose null-key rows contribute to no window expression.

        Variable-width values, such as strings, then cross slice boundaries with no extra shuffle.
        """
        return replace(self, null_is_key=False)

    def sparse(self) -> "Sequencer":
        """Return a sequencer for a subset in which even hot keys have few distinct order values."""
        return self if self.tied_slices else replace(self, cuts=())

    def group(self, df: DataFrame, *columns: str) -> GroupedData:
        """Group by key, order and the given columns, to deduplicate rows before a `walk`.

        Log rows are nearly all distinct, so the grouping normally reuses the window's shuffle.
        If the sample shows tied slices, rows are partially aggregated before the shuffle.
        """
        sliced = self._sliced(df)
        if self._partition and not self.cuts:
            sliced = sliced.repartition(*self._partition)
        return sliced.groupBy(*self._partition, self.order, *columns)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate identical rows, recording their count in `copies`."""
        other_cols = [
            name for name in df.columns if name not in (*self._partition, self.order)
        ]
        return self.group(df, *other_cols).agg(F.count("*").alias("copies"))

    def thin(self, df: DataFrame) -> DataFrame:
        """Deduplicate identical rows in tied slices only. Other rows are kept with `copies` 1."""
        sliced = self._sliced(df)
        passthrough = sliced.withColumn("copies", lit(1).cast("long"))
        if not self.tied_slices:
            return passthrough
        return union_by_name(
            passthrough.filter(~self._is_tied()),
            self.distinct(sliced.filter(self._is_tied())),
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the duplicates removed by `thin`, numbering them in `copy_no`."""
        passthrough = df.drop("copies").withColumn("copy_no", lit(1).cast("long"))
        if not self.tied_slices:
            return passthrough
        return union_by_name(
            passthrough.filter(~self._is_tied()),
            expand_copies(df.filter(self._is_tied())),
        )

    def walk(
        self, df: DataFrame, then_by: Sequence[str] = (), **exprs: WindowExpr
    ) -> DataFrame:
        """Add a column per expression, using row frames sorted by the order column and `then_by`.

        Rows that still tie must be exact duplicates. Apply `group`, `distinct` or `thin` first.
        """
        sliced = self._sliced(df)
        order_by = [col(name) for name in (self.order, *then_by)]
        windowed = _with_window_columns(
            sliced, exprs, _Windows.over(self._partition, order_by, ties=False)
        )
        return self._with_other_slices(windowed, sliced, order_by, exprs)

    def scan(self, df: DataFrame, **exprs: WindowExpr) -> DataFrame:
        """Add a column per expression, using range frames: "before" and "after" exclude tied rows.

        `lag` and `lead` are undefined among ties; use `walk` for them.
        """
        sliced = self._sliced(df)
        order_by = [to_sortable_long(df, self.order)]
        windows = _Windows.over(self._partition, order_by, ties=True)
        if self.tied_slices:
            # Tied slices need only the carry-over, so they skip the shuffle and the window.
            untied = _with_window_columns(
                sliced.filter(~self._is_tied()), exprs, windows
            )
            windowed = union_by_name(
                untied, sliced.filter(self._is_tied()).drop(*exprs)
            )
        else:
            windowed = _with_window_columns(sliced, exprs, windows)
        return self._with_other_slices(windowed, sliced, order_by, exprs)

    def _is_tied(self) -> Column:
        return col(self.slice_column).isin(*self.tied_slices)

    @property
    def _groups(self) -> list[str]:
        return [*self.keys, *self.variants]

    @property
    def _partition(self) -> list[str]:
        return [*self._groups, self.slice_column] if self.cuts else self._groups

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Assign each hot-key row a slice ID: the number of boundaries at or before the row.

        This is a binary search with one projection per step, so that it runs as generated code.
        """
        if not self.cuts or self.slice_column in df.columns:
            return df
        bound_keys, bound_values = (_long_array(part) for part in zip(*self.cuts))
        key = col("_key")
        value = col("_value")
        count = col("_count")
        search_df = df.select(
            "*",
            key_hash(self.keys).alias("_key"),
            _nulls_first_sort_key(df, self.order).alias("_value"),
            when(self.hot_keys.is_hot(), 0).alias("_count"),
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            mid = count + (2**bit - 1)
            bound_key = get(bound_keys, mid)
            bound_value = get(bound_values, mid)
            at_or_after = when(bound_key == key, bound_value <= value).otherwise(
                bound_key < key
            )
            search_df = search_df.withColumn(
                "_count", when(at_or_after, mid + 1).otherwise(count)
            )
        # The explode blocks predicate pushdown, which would inline the steps in exponential space.
        slice_id = explode(array(null_to_zero(count)))
        sliced = search_df.select(*df.columns, slice_id.alias(self.slice_column))
        return (
            sliced
            if self.tied_slices
            else _repartition_for_reuse(sliced, self._partition)
        )

    def _with_other_slices(
        self,
        windowed: DataFrame,
        sliced: DataFrame,
        order_by: Sequence[Column],
        exprs: Mapping[str, WindowExpr],
    ) -> DataFrame:
        if not self.cuts:
            return windowed
        carry = col(_CARRY_COL)
        equal = equal_null if self.null_is_key else operator.eq
        same_slice = [equal(col(name), carry[name]) for name in self._partition]
        merged = {
            name: expr.merge(col(name), carry[name]) for name, expr in exprs.items()
        }
        joined = windowed.join(
            self._carried(sliced, order_by, exprs), same_slice, "left"
        )
        return joined.withColumns(merged).drop(_CARRY_COL)

    def _carried(
        self,
        sliced: DataFrame,
        order_by: Sequence[Column],
        exprs: Mapping[str, WindowExpr],
    ) -> DataFrame:
        """Compute each hot-key slice's carry-over from the key's other slices, with a join hint.

        The result has at most two rows per boundary and variant, regardless of input size. It is
        broadcast if its schema is fixed-width, and otherwise uses a shuffle hash join. Tied slices
        bypass the shuffle, so with them the result is computed eagerly and its actual size is used.
        """
        sort_key = struct(*order_by)
        summaries = (
            sliced.filter(self.hot_keys.is_hot())
            .groupBy(*self._partition)
            .agg(
                *(
                    expr.summary(expr.value, sort_key).alias(name)
                    for name, expr in exprs.items()
                )
            )
        )
        windows = _Windows.over(self._groups, [col(self.slice_column)], ties=False)
        carry_cols = (
            expr.window(col(name), windows).alias(name) for name, expr in exprs.items()
        )
        carry_df = summaries.select(
            struct(*self._partition, *carry_cols).alias(_CARRY_COL)
        )
        if self.tied_slices:
            size_bytes = null_to_zero(
                F.sum(octet_length(col(_CARRY_COL).cast("string")))
            )
            measured = measure(carry_df, size=size_bytes)
            carry_df = measured.rows
            can_broadcast = measured.figures["size"] <= _MAX_BROADCAST_BYTES
        else:
            can_broadcast = _has_fixed_width(carry_df.schema)
        return carry_df.hint("broadcast" if can_broadcast else "shuffle_hash")


def _has_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(
            _has_fixed_width(struct_field.dataType) for struct_field in data_type
        )
    return isinstance(data_type, (NumericType, BooleanType, DateType, TimestampType))


def _repartition_for_reuse(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition a DataFrame so that all its uses in one query read the same shuffle.

    Spark reuses only identical exchanges. An always-true, nondeterministic filter that references
    every column keeps them identical by blocking predicate pushdown and column pruning.
    """
    always_true = (spark_partition_id() >= 0) | (struct("*").cast("string") == "")
    return df.repartition(*partition_by).filter(always_true)


def _with_window_columns(
    df: DataFrame, exprs: Mapping[str, WindowExpr], windows: _Windows
) -> DataFrame:
    return df.withColumns(
        {name: expr.window(expr.value, windows) for name, expr in exprs.items()}
    )


def _nulls_first_sort_key(df: DataFrame, order_col: str) -> Column:
    return coalesce(to_sortable_long(df, order_col), lit(_MIN_LONG))


def _long_array(numbers: Sequence[int]) -> Column:
    """Build a constant array that is sent to the JVM in one call rather than one per element."""
    return split(lit(",".join(map(str, numbers))), ",").cast("array<bigint>")
