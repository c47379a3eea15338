"""Registry of the reports, batch jobs and streaming jobs that the CLI can run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from eventmart.jobs import (
    dictionary_load,
    imports,
    log_copy,
    operations_store,
    order_log,
    shift_history,
    stage_mart,
    turnstile_load,
)
from eventmart.plans.items import reports as items
from eventmart.plans.models import reports as models
from eventmart.plans.orders import reports as orders
from eventmart.plans.presence import reports as presence
from eventmart.plans.quality import reports as quality
from eventmart.plans.shifts import reports as shifts
from eventmart.plans.stages import reports as stages
from eventmart.plans.workload import reports as workload
from eventmart.streaming.items import ItemLocations
from eventmart.streaming.job import StreamJob
from eventmart.streaming.operations import OperationThroughput, WorkBursts
from eventmart.streaming.orders import OrderLogIngest, StartTimeouts
from eventmart.streaming.stages import OrderStages, StageChangeFeed
from eventmart.streaming.turnstile import (
    LongShiftMonitor,
    OfficePresence,
    ShiftSessions,
)

Task = Callable[..., DataFrame]


def _discover_reports(*modules: ModuleType) -> dict[str, Task]:
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


REPORTS = _discover_reports(
    orders, stages, items, shifts, presence, workload, quality, models
)

JOBS: dict[str, Task] = {
    job.__name__: job
    for job in (
        stage_mart.order_stage_report,
        stage_mart.order_stage_merge,
        shift_history.long_shift_report,
        shift_history.long_shift_hourly_history,
        order_log.position_version_upsert,
        order_log.closed_position_purge,
        turnstile_load.turnstile_validated_load,
        operations_store.operations_sorted_store,
        dictionary_load.refresh_dictionaries,
        log_copy.reconcile_log_copy,
        imports.import_table,
        imports.extract_database,
    )
}

STREAMS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        OrderStages,
        StageChangeFeed,
        OrderLogIngest,
        StartTimeouts,
        ItemLocations,
        OperationThroughput,
        WorkBursts,
        LongShiftMonitor,
        ShiftSessions,
        OfficePresence,
    )
}
