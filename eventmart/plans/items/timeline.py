"""Per-item event timelines combining the order, location, state and operation logs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from eventmart.functions.ids import has_item
from eventmart.functions.times import is_at_or_before, seconds_between
from eventmart.operators.sequence import Sequencer, lag, sum_preceding
from eventmart.operators.sets import union_by_name


def build_event_timeline(
    order_details: DataFrame,
    item_locations: DataFrame,
    item_states: DataFrame,
    operations: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Number each item's events by time, kind and code, and add the gap since the previous event.

    Heavily duplicated rows are collapsed into one row with a count before numbering and expanded
    afterwards, so the duplicates do not all pass through a single task.
    """

    def select_events(df: DataFrame, kind: str, code_col: str) -> DataFrame:
        return df.filter(has_item() & is_at_or_before(as_of)).select(
            "item_id",
            "dt",
            lit(kind).alias("event_kind"),
            col(code_col).cast("string").alias("code"),
        )

    events = union_by_name(
        select_events(order_details, "order", "status_id"),
        select_events(item_locations.filter(col("isdeleted") == 0), "location", "mx"),
        select_events(item_states, "state", "state_id"),
        select_events(operations, "operation", "prodtype_id"),
    )
    sequencer = Sequencer.fit(events, ["item_id"], "dt")
    sequenced_events = sequencer.walk(
        sequencer.thin(events),
        then_by=["event_kind", "code"],
        events_before=sum_preceding(col("copies")),
        dt_before=lag(col("dt")),
    )
    gap = when(col("copy_no") == 1, seconds_between("dt_before", "dt")).otherwise(0)
    return sequencer.restore(sequenced_events).select(
        "item_id",
        (col("events_before") + col("copy_no")).alias("seq"),
        "dt",
        "event_kind",
        "code",
        gap.alias("gap_seconds"),
    )
