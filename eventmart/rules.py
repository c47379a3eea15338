"""Business codes and thresholds used by the reports. Each can be overridden in a settings file."""

from dataclasses import dataclass
from enum import StrEnum


class RuleInput(StrEnum):
    """The attribute a stage rule matches on."""

    STATUS = "status"
    STATE = "state"
    PLACE_TYPE = "place_type"
    OPERATION = "operation"


@dataclass(frozen=True)
class StageRule:
    """A rule that assigns `stage` to a position whose `evidence` attribute is in `codes`.

    Status belongs to the position. The other inputs describe its item, and since one physical item
    can fulfil only one position, item-level rules assign their stage to one position per item.
    """

    stage: int
    evidence: RuleInput
    codes: tuple[int | str, ...]


# The fulfilment stages in priority order, each with the warehouse codes that signal it.
FULFILMENT_STAGES = (
    StageRule(9, RuleInput.STATE, ("FTC", "FIS")),
    StageRule(8, RuleInput.PLACE_TYPE, (1106, 1107)),
    StageRule(7, RuleInput.STATUS, (27,)),
    StageRule(3, RuleInput.STATUS, (36,)),
    StageRule(6, RuleInput.OPERATION, (16021, 30001)),
    StageRule(5, RuleInput.OPERATION, (1004, 1204, 1007)),
    StageRule(4, RuleInput.STATUS, (23,)),
    StageRule(2, RuleInput.STATUS, (18,)),
    StageRule(1, RuleInput.STATUS, (4,)),
)


@dataclass(frozen=True)
class OrderRules:
    """Start and closing statuses for positions, and the stage rules for open positions."""

    start_status: int = 18
    closing_statuses: tuple[int, ...] = (1, 8, 14)
    stages: tuple[StageRule, ...] = FULFILMENT_STAGES

    def __post_init__(self) -> None:
        stage_numbers = [rule.stage for rule in self.stages]
        if not stage_numbers or len(set(stage_numbers)) < len(stage_numbers):
            raise ValueError(
                f"each stage needs exactly one rule, got stages {stage_numbers}"
            )

    def stages_by(self, rule_input: RuleInput) -> list[StageRule]:
        """Return the rules that match on `rule_input`, in priority order."""
        return [rule for rule in self.stages if rule.evidence == rule_input]

    def codes(self, rule_input: RuleInput) -> list[int | str]:
        """Return all codes used by the rules that match on `rule_input`."""
        return [code for rule in self.stages_by(rule_input) for code in rule.codes]

    @property
    def milestones(self) -> list[StageRule]:
        """The item-level rules in fulfilment order."""
        item_rules = (rule for rule in self.stages if rule.evidence != RuleInput.STATUS)
        return sorted(item_rules, key=lambda rule: rule.stage)


@dataclass(frozen=True)
class ShiftRules:
    """Thresholds for sessionizing badge reads into shifts and flagging long shifts.

    Hours are counted as clock-hour boundaries crossed. An entry starts a shift when it comes more
    than `exit_gap_h` after an exit, or more than `entry_gap_h` after another entry.
    """

    lookback_days: int = 14
    exit_gap_h: int = 7
    entry_gap_h: int = 22
    long_from_h: int = 15
    long_to_h: int = 22
    recent_work_days: int = 5

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 0 or self.long_from_h > self.long_to_h:
            raise ValueError(f"thresholds must be non-negative and in order: {self}")
