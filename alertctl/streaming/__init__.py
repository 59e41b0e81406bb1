"""Structured Streaming versions of the controls.

A control must account for every row, and rows can arrive weeks late, so no monitor sets a watermark. Results are
independent of micro-batch boundaries and arrival order, and each monitor resumes from its checkpoint on restart.
"""

from alertctl.streaming.bursts import AlertBursts
from alertctl.streaming.decisions import (
    DecisionIngest,
    DecisionVolumes,
    IneligibleAlerts,
)
from alertctl.streaming.deliveries import ControlTotals, FirstMessages, OverdueAlerts

__all__ = [
    "AlertBursts",
    "ControlTotals",
    "DecisionIngest",
    "DecisionVolumes",
    "FirstMessages",
    "IneligibleAlerts",
    "OverdueAlerts",
]
