"""Text forms of results: console lines, ISO times and number formats.

Numbers are rounded half up from their exact binary value (so 1.005, which is
stored just below 1.005, prints as 1.00 and 0.125 prints as 0.13), all in JVM
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_half_up(x: Column, digits: int) -> Column:
    """``x`` with ``digits`` decimals, rounded half up from its exact value.

    ``format_number`` rounds the exact binary value but breaks exact ties to
    even; an exact tie is a dyadic value, so it is detected with arithmetic
    that is exact in binary and nudged away from zero.
    """
    scale = 10 ** digits
    dyadic = 2 ** (digits + 1)
    is_tie = (F.floor(x * dyadic) == x * dyadic) & (
        F.abs(x * F.lit(scale) - F.floor(x * F.lit(scale))) == F.lit(0.5))
    nudged = F.when(is_tie, x + F.signum(x) * F.lit(0.25 / scale)).otherwise(x)
    text = F.regexp_replace(F.format_number(nudged, digits), ",", "")
    return (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(text)
    )


def java_double_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, as Java prints it
    (96.0, 101.25, 1.0E7)."""
    return x.cast("string")


def iso_local_text(ts: Column, keep_zero_seconds: bool) -> Column:
    """ISO local time text with 0, 3 or 6 fraction digits, the fewest that keep
    it exact.  Without ``keep_zero_seconds``, ':00' is dropped when seconds and
    fraction are both zero (yyyy-MM-ddTHH:mm)."""
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if not keep_zero_seconds:
        full = F.regexp_replace(full, r":00[.]000000$", "")
    full = F.regexp_replace(full, r"[.]000000$", "")
    return F.regexp_replace(full, r"([.][0-9]{3})000$", "$1")


def average_line(df_cols=None) -> Column:
    """'AVG: Machine=…, sensor=… Type=…, Average=…, Timestamp=…'."""
    return F.concat(
        F.lit("AVG: Machine="), F.col("machine_id"),
        F.lit(", sensor="), F.col("sensor_id"),
        F.lit(" Type="), F.col("sensor_type"),
        F.lit(", Average="), fixed_half_up(F.col("avg_value"), 2),
        F.lit(", Timestamp="), iso_local_text(F.col("last_ts"), keep_zero_seconds=False),
    )


def alert_message(threshold: float = 95.0) -> Column:
    """Open text for is_alert rows, recovery text for the others."""
    value = fixed_half_up(F.col("avg_value"), 2)
    threshold_text = fixed_half_up(F.lit(float(threshold)), 1)
    opened = F.concat(
        F.lit("(!) HIGH "), F.upper(F.col("sensor_type")), F.lit(" ALERT: Machine="),
        F.col("machine_id"), F.lit(", sensorId="), F.col("sensor_id"),
        F.lit(", temperature="), value, F.lit("°C (Threshold="), threshold_text, F.lit("°C)"),
    )
    closed = F.concat(
        F.col("sensor_type"), F.lit(" NORMAL: Machine="), F.col("machine_id"),
        F.lit(", sensorId="), F.col("sensor_id"), F.lit(", temperature="), value, F.lit("°C"),
    )
    return F.when(F.col("is_alert"), opened).otherwise(closed)


def alert_line() -> Column:
    """Record text of an alert event: 'AlertEvent[machineId=…, …, message=…]'."""
    return F.concat(
        F.lit("AlertEvent[machineId="), F.col("machine_id"),
        F.lit(", sensorId="), F.col("sensor_id"),
        F.lit(", type="), F.col("sensor_type"),
        F.lit(", temperatureValue="), java_double_text(F.col("avg_value")),
        F.lit(", isAlertState="), F.when(F.col("is_alert"), F.lit("true")).otherwise(F.lit("false")),
        F.lit(", message="), F.col("message"), F.lit("]"),
    )


def health_line() -> Column:
    """'HEALTH: Machine=…, Score=…/100, Status=…, metrics=…'."""
    return F.concat(
        F.lit("HEALTH: Machine="), F.col("machine_id"),
        F.lit(", Score="), fixed_half_up(F.col("score"), 1),
        F.lit("/100, Status="), F.col("status"),
        F.lit(", metrics="), F.col("n_metrics").cast("string"),
    )
