"""Structured Streaming jobs: mediation into the store and message publishing."""

from cdrflow.streaming.mediation import (
    batch_metrics,
    mediation_stream,
    start_console_preview,
    start_mediation_stream,
    start_quarantine_stream,
)
from cdrflow.streaming.publish import start_publish_stream

__all__ = [
    "batch_metrics",
    "mediation_stream",
    "start_console_preview",
    "start_mediation_stream",
    "start_publish_stream",
    "start_quarantine_stream",
]
