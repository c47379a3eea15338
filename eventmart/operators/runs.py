"""Gaps-and-islands operators: run-length encoding and gap-based sessionization."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from eventmart.functions.times import seconds_between
from eventmart.operators.sequence import (
    Sequencer,
    lead,
    max_before,
    lag,
    sum_preceding,
    partition_sum,
)


def collapse_runs(
    df: DataFrame, sequencer: Sequencer, value_col: str, time_col: str = "dt"
) -> DataFrame:
    """Collapse each run of consecutive rows with the same non-null `value_col` into one row.

    Rows must be unique by the sequencer's keys and order. Besides the keys and the value, a run has
    `run_no` counting from 1, `n_rows`, `dt_from` (the time of its first row), and the next run's
    value and time in `next_value` and `dt_to`, which are null for the last run.
    """
    one = lit(1)
    windowed = sequencer.walk(
        df,
        _previous=lag(col(value_col)),
        _rows_before=sum_preceding(one),
        _rows=partition_sum(one),
    )
    run_starts = windowed.filter(~col("_previous").eqNullSafe(col(value_col)))
    runs = sequencer.walk(
        run_starts,
        _runs_before=sum_preceding(one),
        _rows_before_next=lead(col("_rows_before")),
        dt_to=lead(col(time_col)),
        next_value=lead(col(value_col)),
    )
    return runs.select(
        *sequencer.keys,
        (col("_runs_before") + 1).alias("run_no"),
        value_col,
        (coalesce("_rows_before_next", "_rows") - col("_rows_before")).alias("n_rows"),
        col(time_col).alias("dt_from"),
        "dt_to",
        "next_value",
    )


def sessionize_spans(
    spans: DataFrame,
    sequencer: Sequencer,
    end_col: str,
    max_gap_seconds: int,
    into: str,
) -> DataFrame:
    """Add each span's session start as `into`. A gap over `max_gap_seconds` starts a new session.

    A span runs from the sequencer's order column to `end_col`. Group by the keys and `into` to
    merge each session. Spans may overlap and may themselves be previously merged sessions.
    """
    start = col(sequencer.order)
    with_max_end = sequencer.scan(spans, _reached=max_before(col(end_col)))
    is_same_session = seconds_between("_reached", start) <= max_gap_seconds
    session_start = when(~coalesce(is_same_session, lit(False)), start)
    sessions = sequencer.scan(with_max_end, _opened_before=max_before(session_start))
    return sessions.select(
        *spans.columns, coalesce(session_start, "_opened_before").alias(into)
    )
