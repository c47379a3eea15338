"""Streaming jobs on the order change log."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from eventmart.functions.times import add_duration
from eventmart.operators.asof import AsofCandidates, asof_join
from eventmart.operators.sets import diff_by_key, union_by_name
from eventmart.operators.sized import sized_join
from eventmart.plans.items.logs import select_non_null_events
from eventmart.plans.orders.positions import filter_start_changes
from eventmart.rules import RuleInput
from eventmart.scratch import materialize, measure
from eventmart.sinks.tables import HistoryTable, RowFilter, Table
from eventmart.sources.schemas import BIGINT, LOG_SCHEMAS, TIMESTAMP, schema
from eventmart.streaming.job import BATCHES_PER_TRIM, StreamJob, batch_label
from eventmart.warehouse import SettingsOrFolder

_CHANGE_KEY = ["position_id", "log_id"]


class OrderLogIngest(StreamJob):
    """Ingest each order change exactly once, no matter how late a duplicate arrives.

    Batches are deduplicated against the history table, which avoids unbounded streaming state.
    The table is sorted by `log_id`, and each batch is only compared with its own `log_id` range.
    """

    name = "order_log_ingest"
    logs = ("order_details",)

    def __init__(
        self,
        spark: SparkSession,
        settings: SettingsOrFolder,
        batches_per_trim: int = BATCHES_PER_TRIM,
    ) -> None:
        super().__init__(spark, settings)
        self.history = HistoryTable(
            spark, self.path("changes"), LOG_SCHEMAS["order_details"], ["log_id"]
        )
        self._batches_per_trim = batches_per_trim

    def prepare(self, order_details: DataFrame) -> DataFrame:
        return order_details

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        partition = batch_label(batch_id)
        if partition in self.history.parts():
            return
        self.history.trim(self._batches_per_trim)
        min_log_id, max_log_id = batch_df.agg(F.min("log_id"), F.max("log_id")).first()
        existing_df = self.history.read().filter(
            col("log_id").between(min_log_id, max_log_id)
        )
        new_df = batch_df.dropDuplicates(_CHANGE_KEY).join(
            existing_df, _CHANGE_KEY, "left_anti"
        )
        self.history.put(partition, new_df)

    def read(self) -> DataFrame:
        return self.history.read()


class StartTimeouts(StreamJob):
    """Alert on order starts whose item does not reach its first milestone operation in time.

    A stream-stream join would need a watermark and could not retract an alert. The job instead
    stores the operations and the unmatched starts, and re-evaluates the items in each batch.
    """

    name = "start_timeouts"
    logs = ("order_details", "operations")

    def __init__(
        self,
        spark: SparkSession,
        settings: SettingsOrFolder,
        allowance: timedelta = timedelta(hours=48),
    ) -> None:
        super().__init__(spark, settings)
        self.allowance = allowance
        self.operations = HistoryTable(
            spark, self.path("operations"), schema(item_id=BIGINT, dt=TIMESTAMP), ["dt"]
        )
        self.unserved = Table(
            spark,
            self.path("unserved"),
            schema(
                position_id=BIGINT, log_id=BIGINT, item_id=BIGINT, dt_start=TIMESTAMP
            ),
            sort_by=["dt_start"],
            key=_CHANGE_KEY,
        )

    def prepare(self, order_details: DataFrame, operations: DataFrame) -> DataFrame:
        rules = self.data.order_rules
        first_milestone = min(
            rules.stages_by(RuleInput.OPERATION), key=lambda rule: rule.stage
        )
        starts_df = filter_start_changes(order_details, rules).select(
            *_CHANGE_KEY, "item_id", col("dt").alias("dt_start")
        )
        milestones_df = select_non_null_events(operations, "prodtype_id").filter(
            col("prodtype_id").isin(*first_milestone.codes)
        )
        return union_by_name(starts_df, milestones_df.select("item_id", "dt"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        partition = batch_label(batch_id)
        is_start = col("dt_start").isNotNull()
        # Materialize once: each use of `batch_df` would rescan its files for only a few relevant rows.
        measured_batch = measure(
            batch_df,
            first_start=F.min(unix_micros("dt_start")),
            last_start=F.max(unix_micros("dt_start")),
            first_work=F.min(unix_micros("dt")),
            last_work=F.max(unix_micros("dt")),
        )
        self.operations.trim(BATCHES_PER_TRIM)
        self.operations.put(partition, measured_batch.rows.filter(~is_start))

        # Stored starts and operations were already compared, so only match them against new rows.
        is_candidate_operation = col("dt").between(
            measured_batch.time("first_start"),
            add_duration(measured_batch.time("last_start"), self.allowance),
        )
        is_candidate_start = col("dt_start").between(
            add_duration(measured_batch.time("first_work"), -self.allowance),
            measured_batch.time("last_work"),
        )
        filter_batch_items = _make_item_filter(measured_batch.rows)
        operations_df = union_by_name(
            self.operations.read_part(partition),
            self.operations.read(excluding=partition).filter(is_candidate_operation),
        )
        existing_df = materialize(
            self.unserved.read(
                lambda df: filter_batch_items(df.filter(is_candidate_start))
            )
        )
        # Materialize both sides: the as-of join reads each twice, once to sample for hot keys.
        starts_df = materialize(
            union_by_name(
                existing_df, measured_batch.rows.filter(is_start).drop("dt")
            ).distinct()
        )
        joined_df = asof_join(
            starts_df,
            AsofCandidates(
                materialize(_make_item_filter(starts_df)(operations_df)), "dt"
            ),
            by=["item_id"],
            time="dt_start",
            direction="forward",
        )
        is_on_time = col("dt") <= add_duration("dt_start", self.allowance)
        unmatched_df = joined_df.filter(~is_on_time.eqNullSafe(True)).drop("dt")
        self.unserved.apply(diff_by_key(existing_df, unmatched_df, _CHANGE_KEY))

    def read(self) -> DataFrame:
        unmatched_df = self.unserved.read().withColumn(
            "dt_deadline", add_duration("dt_start", self.allowance)
        )
        return unmatched_df.filter(col("dt_deadline") <= self.data.now())


def _make_item_filter(df: DataFrame) -> RowFilter:
    """Return a filter that semi-joins a DataFrame to the distinct item IDs in `df`."""
    item_ids = measure(df.select("item_id").distinct())
    return partial(sized_join, few=item_ids, key="item_id", how="left_semi")
