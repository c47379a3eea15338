"""As-of joins: match each row with the nearest earlier or later row of another DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from eventmart.operators.sequence import (
    Sequencer,
    max_before,
    min_after,
    to_sortable_long,
)
from eventmart.operators.sets import union_by_name

_TIME_COL = "_at"


@dataclass(frozen=True)
class AsofCandidates:
    """The candidate rows on the right side of an as-of join.

    When candidates tie on time, a backward join takes the largest and a forward join the
    smallest, ordered by `tie_break` and then by the remaining columns from left to right.
    """

    rows: DataFrame
    time: str
    tie_break: Sequence[Column] = ()


def asof_join(
    left: DataFrame,
    *right_sides: AsofCandidates,
    by: Sequence[str],
    time: str,
    direction: Literal["backward", "forward"] = "backward",
    strict: bool = True,
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Join each left row to its nearest candidate from each right side.

    All inputs are unioned and scanned once in time order, so there is a single shuffle regardless
    of the number of right sides, and no intermediate fan-out. Left rows are never duplicated, and a
    null join key or time never matches.

    Args:
        left: The DataFrame to add columns to.
        right_sides: The candidates to match. Except for `by`, column names must be unique across
            all inputs.
        by: The equi-join keys.
        time: The time column of `left`.
        direction: Whether to look for an earlier or a later candidate.
        strict: Whether to exclude candidates with exactly the same time.
        how: The join type. `inner` drops rows that are unmatched on any right side.
    """
    if direction not in ("backward", "forward") or how not in ("left", "inner"):
        raise ValueError(
            f"unsupported as-of join: direction={direction!r}, how={how!r}"
        )
    nearest_fn, inclusive_offset = (
        (max_before, 1) if direction == "backward" else (min_after, -1)
    )
    sides_by_name = {f"_match_{i}": side for i, side in enumerate(right_sides)}

    probe_df = left if how == "left" else left.dropna(subset=[*by, time])
    probe_df = probe_df.withColumn(
        _TIME_COL, to_sortable_long(left, time) + (0 if strict else inclusive_offset)
    )
    combined_df = union_by_name(
        probe_df,
        *(
            _pack_candidates(side, by, f"{name}_offer")
            for name, side in sides_by_name.items()
        ),
    )

    scan_aggs = {name: nearest_fn(col(f"{name}_offer")) for name in sides_by_name}
    scanned_df = (
        Sequencer.fit(combined_df, by, _TIME_COL)
        .ignoring_null_keys()
        .scan(combined_df, **scan_aggs)
    )
    for name in sides_by_name:
        scanned_df = scanned_df.filter(col(f"{name}_offer").isNull())
        if how == "inner":
            scanned_df = scanned_df.filter(col(name).isNotNull())
    right_cols = (
        when(col(_TIME_COL).isNotNull(), col(name)[column]).alias(column)
        for name, side in sides_by_name.items()
        for column in side.rows.columns
        if column not in by
    )
    return scanned_df.select(*left.columns, *right_cols)


def _pack_candidates(
    side: AsofCandidates, by: Sequence[str], output_col: str
) -> DataFrame:
    """Pack each candidate into a struct that sorts by time and then by the tie-breakers."""
    tie_break = (column.alias(f"_tie_{i}") for i, column in enumerate(side.tie_break))
    payload = (column for column in side.rows.columns if column not in (*by, side.time))
    candidate = struct(side.time, *tie_break, *payload)
    valid_df = side.rows.dropna(subset=[*by, side.time])
    return valid_df.select(
        *by,
        to_sortable_long(side.rows, side.time).alias(_TIME_COL),
        candidate.alias(output_col),
    )
