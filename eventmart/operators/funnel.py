"""Ordered funnel analysis: track each start event's progress through a sequence of steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from eventmart.operators.sequence import Sequencer, min_after
from eventmart.operators.sets import union_by_name
from eventmart.operators.sized import prefilter
from eventmart.scratch import materialize, measure


def compute_funnel(
    starts_df: DataFrame, step_dfs: Sequence[DataFrame], key: str, time_col: str = "dt"
) -> DataFrame:
    """Add `steps_reached` to each start event, and `dt_finished` if it completed all steps.

    A step is reached at its earliest event with the same key that is strictly later than the
    previous step. Outcomes are propagated backwards from the last step, so all steps share one
    shuffle and any number of start events can match the same step events without join fan-out. Keys
    and times must not be null.
    """
    event_dfs = (
        step_df.select(key, time_col, lit(step_number).alias("_step"))
        for step_number, step_df in enumerate(step_dfs, start=1)
    )
    measured_starts = measure(starts_df.withColumn("_step", lit(0)))
    funnel_df = union_by_name(
        measured_starts.rows,
        materialize(prefilter(union_by_name(*event_dfs), measured_starts, key)),
    )
    sequencer = Sequencer.fit(funnel_df, [key], time_col)

    step = col("_step")
    steps_reached, finished_at = step, col(time_col)
    for step_number in range(len(step_dfs), 0, -1):
        outcome = struct(
            time_col, steps_reached.alias("reached"), finished_at.alias("finished")
        )
        funnel_df = sequencer.scan(
            funnel_df, _next=min_after(when(step == step_number, outcome))
        )
        funnel_df = funnel_df.filter(step < step_number)
        steps_reached = coalesce("_next.reached", step)
        finished_at = col("_next.finished")
    return funnel_df.select(
        *starts_df.columns,
        steps_reached.alias("steps_reached"),
        finished_at.alias("dt_finished")
    )
