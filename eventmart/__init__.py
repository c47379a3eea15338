"""Order-stage and shift reporting for marketplace warehouses, on Apache Spark."""

from eventmart.rules import OrderRules, ShiftRules, StageRule
from eventmart.session import build_session
from eventmart.settings import Settings
from eventmart.warehouse import Warehouse

__all__ = [
    "OrderRules",
    "Settings",
    "ShiftRules",
    "StageRule",
    "Warehouse",
    "build_session",
]
