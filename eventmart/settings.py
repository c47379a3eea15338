"""Run configuration: sources, targets, the as-of time and business rules."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from os import PathLike, fspath
from typing import Any

from eventmart.files import read_text
from eventmart.functions.times import instant
from eventmart.rules import RuleInput, OrderRules, ShiftRules, StageRule
from eventmart.sources.source import Source

# Snapshot time of the January 2024 extract.
EXTRACT_AS_OF = datetime(2024, 1, 31, tzinfo=UTC)


class SettingsError(ValueError):
    """Raised when the settings are malformed or a required setting is missing."""


@dataclass(frozen=True)
class Settings:
    """Configuration for a single run.

    Attributes:
        data_dir: Directory of `<table>.parquet` inputs, for tables without an entry in `sources`.
        sources: Source configuration per input table.
        streams: Streaming source per log; defaults to the log's batch source.
        output_dir: Directory for output tables without an entry in `targets`. If neither is set,
            the job is a dry run and writes to a new scratch directory.
        targets: Output path per table.
        catalog: Catalog names under which batch jobs and reports register tables for SQL access.
        as_of: The run time. Defaults to the wall clock.
        history_days: Lookback window for daily reports.
    """

    data_dir: str | None = None
    sources: Mapping[str, Source] = field(default_factory=dict)
    streams: Mapping[str, Source] = field(default_factory=dict)
    output_dir: str | None = None
    targets: Mapping[str, str] = field(default_factory=dict)
    catalog: Mapping[str, str] = field(default_factory=dict)
    as_of: datetime | None = None
    history_days: int = 42
    order_rules: OrderRules = OrderRules()
    shift_rules: ShiftRules = ShiftRules()

    @classmethod
    def for_extract(cls, data_dir: str | PathLike) -> "Settings":
        """Return settings with the default rules for the static extract in `data_dir`."""
        return cls(data_dir=fspath(data_dir), as_of=EXTRACT_AS_OF)

    @classmethod
    def load(cls, path: str | PathLike) -> "Settings":
        """Load a JSON file whose keys match this class's attributes. Unknown keys are rejected."""
        try:
            raw_config = json.loads(read_text(path))
            parsed_config = {
                key: _PARSERS[key](value) if key in _PARSERS else value
                for key, value in raw_config.items()
                if value is not None
            }
            return cls(**parsed_config)
        except (OSError, AttributeError, KeyError, TypeError, ValueError) as error:
            raise SettingsError(f"cannot use settings file {path}: {error}") from error

    def source(self, table_name: str) -> Source:
        """Return the source for an input table."""
        if table_name in self.sources:
            return self.sources[table_name]
        if self.data_dir is None:
            raise SettingsError(
                f"no source for {table_name}: set data_dir or sources.{table_name}"
            )
        return Source(path=f"{self.data_dir}/{table_name}.parquet")

    def stream(self, log_name: str) -> Source:
        """Return the streaming source for a log, falling back to its batch source."""
        return self.streams.get(log_name) or self.source(log_name)

    def target(self, table_name: str) -> str | None:
        """Return the output path for a table, or None in a dry run."""
        if table_name in self.targets:
            return self.targets[table_name]
        if self.targets and not self.output_dir:
            raise SettingsError(
                f"no target for {table_name}: set output_dir or targets.{table_name}"
            )
        return f"{self.output_dir}/{table_name}" if self.output_dir else None


def _parse_sources(entries: Mapping[str, Any]) -> dict[str, Source]:
    return {table_name: Source(**entry) for table_name, entry in entries.items()}


def _parse_order_rules(entry: Mapping[str, Any]) -> OrderRules:
    kwargs = dict(entry)
    if "closing_statuses" in kwargs:
        kwargs["closing_statuses"] = tuple(kwargs["closing_statuses"])
    if "stages" in kwargs:
        kwargs["stages"] = tuple(
            StageRule(rule["stage"], RuleInput(rule["evidence"]), tuple(rule["codes"]))
            for rule in kwargs["stages"]
        )
    return OrderRules(**kwargs)


_PARSERS = {
    "sources": _parse_sources,
    "streams": _parse_sources,
    "as_of": instant,
    "order_rules": _parse_order_rules,
    "shift_rules": lambda entry: ShiftRules(**entry),
}
