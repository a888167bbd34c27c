"""Parameters of the monitoring job, with the values the job ships with.

Every window width, threshold, penalty rule and status band is an argument of
the operators; these dataclasses hold the defaults in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SENSOR_TYPES = ("TEMPERATURE", "PRESSURE", "VIBRATION")

# Health penalty rules, checked in order for each window average:
# (sensor type, comparison, bound, penalty).  All bounds are strict.
DEFAULT_PENALTY_RULES = (
    ("TEMPERATURE", ">", 95.0, 10.0),
    ("TEMPERATURE", ">", 85.0, 5.0),
    ("PRESSURE", ">", 45.0, 8.0),
    ("PRESSURE", "<", 25.0, 8.0),
    ("VIBRATION", ">", 2500.0, 7.0),
)

# Status bands: the first band whose lower bound the score reaches wins.
DEFAULT_STATUS_BANDS = (
    (90.0, "EXCELLENT"),
    (75.0, "GOOD"),
    (60.0, "FAIR"),
    (40.0, "POOR"),
)
LOWEST_STATUS = "CRITICAL"


@dataclass(frozen=True)
class HealthRules:
    """How window averages turn into a machine health score."""

    window: str = "30 seconds"
    base_score: float = 100.0
    floor_score: float = 0.0
    penalty_rules: tuple = DEFAULT_PENALTY_RULES
    status_bands: tuple = DEFAULT_STATUS_BANDS
    lowest_status: str = LOWEST_STATUS


@dataclass(frozen=True)
class AlertRules:
    """Edge-triggered threshold alerts on one sensor type."""

    sensor_type: str = "TEMPERATURE"
    threshold: float = 95.0


@dataclass(frozen=True)
class MonitoringConfig:
    """All settings of the monitoring job."""

    average_window: str = "10 seconds"
    watermark_delay: str = "5 seconds"
    checkpoint_interval: str = "5 seconds"
    health: HealthRules = field(default_factory=HealthRules)
    alerts: AlertRules = field(default_factory=AlertRules)
    metric_name: str = "sensor_stats"
    device_utc_offset: str = "+03:00"
    missing_value: float | None = 0.0
    source_topic: str = "sensor-metrics-data"
    alert_topic: str = "sensor-alerts"


DEFAULT_CONFIG = MonitoringConfig()
