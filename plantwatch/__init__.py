"""Spark-native monitoring of machine sensor telemetry.

Raw sensor readings arrive as JSON records on a message topic.  This package
validates them, averages them in event-time windows, raises edge-triggered
temperature alerts, scores machine health, turns averages into labelled metric
samples and answers dashboard trend queries.  Every operator is a
``DataFrame -> DataFrame`` function, so the same code serves batch backfills
and Structured Streaming jobs.
"""

from plantwatch.config import (
    AlertRules,
    HealthRules,
    MonitoringConfig,
    DEFAULT_CONFIG,
)

__all__ = ["AlertRules", "HealthRules", "MonitoringConfig", "DEFAULT_CONFIG"]
