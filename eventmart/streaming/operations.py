"""Streaming jobs for the operations log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros

from eventmart.functions.ids import item_id_or_null
from eventmart.functions.times import epoch_period, add_duration
from eventmart.operators.joins import lookup
from eventmart.operators.runs import sessionize_spans
from eventmart.operators.sequence import Sequencer
from eventmart.operators.sets import diff_by_key, union_by_name
from eventmart.operators.sized import sized_join
from eventmart.operators.snapshots import aggregate_by_key
from eventmart.scratch import materialize, measure
from eventmart.sinks.tables import Table
from eventmart.sources.schemas import BIGINT, TIMESTAMP, schema
from eventmart.streaming.job import ClockedJob
from eventmart.warehouse import SettingsOrFolder

THROUGHPUT_SCHEMA = schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    prodtypepart_id=BIGINT,
    qty_opers=BIGINT,
    n_no_item=BIGINT,
)
BURST_SCHEMA = schema(
    employee_id=BIGINT, dt_first=TIMESTAMP, dt_last=TIMESTAMP, qty_opers=BIGINT
)


class OperationThroughput(ClockedJob):
    """Count operations per type group in one-hour windows that slide every 15 minutes."""

    name = "operation_throughput"
    logs = ("operations",)

    def __init__(self, spark: SparkSession, settings: SettingsOrFolder) -> None:
        super().__init__(spark, settings)
        key = ["window_start", "prodtypepart_id"]
        self.result = Table(spark, self.path("counts"), THROUGHPUT_SCHEMA, key[:1], key)

    def admit(self, batch_df: DataFrame, run_time: datetime, tag: str) -> None:
        window_start = col("window_start")
        window = col("window")
        batch_counts = measure(
            lookup(batch_df, self.current_inputs().prod_types)
            .groupBy(F.window("dt", "1 hour", "15 minutes"), "prodtypepart_id")
            .agg(
                count("*").alias("qty_opers"),
                count_if(item_id_or_null().isNull()).alias("n_no_item"),
            )
            .withColumns(
                {"window_start": window["start"], "window_end": window["end"]}
            ),
            first=F.min(unix_micros(window_start)),
            last=F.max(unix_micros(window_start)),
        )
        in_batch_range = window_start.between(
            batch_counts.time("first"), batch_counts.time("last")
        )
        existing_df = self.result.read(only=lambda df: df.filter(in_batch_range))
        aggregates = {name: F.sum(name) for name in ("qty_opers", "n_no_item")}
        updated_df = aggregate_by_key(
            union_by_name(existing_df, batch_counts.rows),
            [*self.result.key, "window_end"],
            aggregates,
        )
        self.result.apply(diff_by_key(existing_df, updated_df, self.result.key), tag)


class WorkBursts(ClockedJob):
    """Sessionize each employee's operations into bursts of uninterrupted work.

    Without a watermark, `session_window` would re-emit every burst in every micro-batch and send a
    hot key, such as a machine account, to a single task. Instead, this job merges each micro-batch
    into only the stored bursts it could affect.
    """

    name = "work_bursts"
    logs = ("operations",)

    def __init__(
        self,
        spark: SparkSession,
        settings: SettingsOrFolder,
        max_gap_seconds: int = 300,
    ) -> None:
        super().__init__(spark, settings)
        self.max_gap_seconds = max_gap_seconds
        self.result = Table(
            spark,
            self.path("bursts"),
            BURST_SCHEMA,
            ["dt_last"],
            key=["employee_id", "dt_first"],
        )

    def admit(self, batch_df: DataFrame, run_time: datetime, tag: str) -> None:
        gap_seconds = self.max_gap_seconds
        aggregates = {
            "dt_first": F.min("dt_first"),
            "dt_last": F.max("dt_last"),
            "qty_opers": F.sum("qty_opers"),
        }

        # Operations in one gap-sized bucket share a burst, so pre-aggregate before the shuffle.
        bucketed_df = batch_df.dropna(subset=["employee_id"]).select(
            "employee_id",
            epoch_period("dt", gap_seconds).alias("period"),
            col("dt").alias("dt_first"),
            col("dt").alias("dt_last"),
            lit(1).alias("qty_opers"),
        )
        batch_spans = materialize(
            aggregate_by_key(bucketed_df, ["employee_id", "period"], aggregates).drop(
                "period"
            )
        )
        cutoff = add_duration(F.min("dt_first"), timedelta(seconds=-gap_seconds)).alias(
            "dt_reach"
        )
        employee_cutoffs = measure(
            batch_spans.groupBy("employee_id").agg(cutoff),
            earliest=F.min(unix_micros("dt_reach")),
        )

        def filter_merge_candidates(bursts: DataFrame) -> DataFrame:
            recent_bursts = bursts.filter(
                col("dt_last") >= employee_cutoffs.time("earliest")
            )
            joined_df = sized_join(recent_bursts, employee_cutoffs, "employee_id")
            return joined_df.filter(col("dt_last") >= col("dt_reach")).drop("dt_reach")

        existing_df = materialize(self.result.read(only=filter_merge_candidates))
        spans = union_by_name(existing_df, batch_spans)
        sequencer = Sequencer.fit(spans, ["employee_id"], "dt_first")
        sessionized_df = sessionize_spans(
            spans, sequencer, "dt_last", gap_seconds, into="burst"
        )
        updated_df = aggregate_by_key(
            sessionized_df, ["employee_id", "burst"], aggregates
        ).drop("burst")
        self.result.apply(diff_by_key(existing_df, updated_df, self.result.key), tag)
