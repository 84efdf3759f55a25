"""Compute per-minute reliability metrics from service event logs with Spark."""

from minutegauge.operators.cleaning import drop_report, rejected_events, valid_events
from minutegauge.operators.lookup import InvalidLookup, health, lookup
from minutegauge.operators.metrics import minute_metrics
from minutegauge.plans.refresh import Outputs, RunSummary, refresh
from minutegauge.session import configure
from minutegauge.sources.jsonl import read_events, read_lines
from minutegauge.sources.stored_metrics import read_stored_metrics
from minutegauge.sources.workspace import tidy_workspace

__all__ = [
    "InvalidLookup",
    "Outputs",
    "RunSummary",
    "configure",
    "drop_report",
    "health",
    "lookup",
    "minute_metrics",
    "read_events",
    "read_lines",
    "read_stored_metrics",
    "refresh",
    "rejected_events",
    "tidy_workspace",
    "valid_events",
]
