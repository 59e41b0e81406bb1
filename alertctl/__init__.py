"""Operational controls for low-balance alerts, implemented as Spark jobs."""

from alertctl.period import ControlRun
from alertctl.rules import Rules
from alertctl.session import build_session

__all__ = ["ControlRun", "Rules", "build_session"]
