"""The alert topic as a downstream consumer sees it: parse, deduplicate and
rebuild alert episodes, tolerating repeats and lost closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.config import SENSOR_TYPES
from plantwatch.functions.stats import exact_mean
from plantwatch.functions.validation import UUID_PATTERN

ALERT_FIELDS = ("machineId", "sensorId", "type", "temperatureValue", "isAlertState", "message")
_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
PARSED_COLUMNS = ["partition", "offset", "machine_id", "sensor_id", "sensor_type", "temperature_value",
                  "is_alert", "message", "emitted_at"]
COPY_KEYS = ["machine_id", "sensor_id", "sensor_type", "temperature_value", "is_alert", "message", "emitted_at"]


def parse_alert_records(records: DataFrame) -> DataFrame:
    """Every alert record with its typed fields and ``readable`` (true when the
    value is one JSON object with exactly the six alert fields, well typed)."""
    raw = F.col("value").cast("string")
    # The fields are flat, so a value without its strings is one pair of braces and nothing else.
    flat = F.regexp_replace(raw, r'"(\\.|[^"\\])*+"', "").rlike(r"\A\s*\{[^{}]*\}\s*\z")
    obj = F.when(F.is_valid_utf8(raw) & flat, F.try_parse_json(raw)).try_cast("map<string,variant>")
    staged = records.withColumn("_o", obj).select(
        "*", *[F.element_at(F.col("_o"), F.lit(f)).alias(f"_{f}") for f in ALERT_FIELDS])

    def kind(f):
        return F.schema_of_variant(F.col(f"_{f}"))

    def text(f):
        return F.try_variant_get(F.col(f"_{f}"), "$", "string")

    known = F.array(*[F.lit(f) for f in ALERT_FIELDS])
    readable = (
        F.col("_o").isNotNull()
        & (F.size(F.map_keys("_o")) == len(ALERT_FIELDS))
        & F.forall(F.map_keys("_o"), lambda k: F.array_contains(known, k))
        & (kind("machineId") == "STRING") & text("machineId").rlike(UUID_PATTERN)
        & (kind("sensorId") == "STRING") & text("sensorId").rlike(UUID_PATTERN)
        & (kind("type") == "STRING") & text("type").isin(*SENSOR_TYPES)
        & kind("temperatureValue").rlike(_NUMERIC)
        & (kind("isAlertState") == "BOOLEAN")
        & (kind("message") == "STRING")
    )
    return staged.select(
        "key", "partition", "offset",
        F.coalesce(readable, F.lit(False)).alias("readable"),
        F.lower(text("machineId")).alias("machine_id"),
        F.lower(text("sensorId")).alias("sensor_id"),
        text("type").alias("sensor_type"),
        F.try_variant_get(F.col("_temperatureValue"), "$", "double").alias("temperature_value"),
        F.try_variant_get(F.col("_isAlertState"), "$", "boolean").alias("is_alert"),
        text("message").alias("message"),
        F.col("timestamp").alias("emitted_at"),
    )


def alert_topic_parse(records: DataFrame) -> DataFrame:
    return parse_alert_records(records).where("readable").select(*PARSED_COLUMNS)


def alert_topic_dedup(parsed: DataFrame) -> DataFrame:
    """One row per group of copies: the earliest by (partition, offset)."""
    first = parsed.groupBy(*COPY_KEYS).agg(F.min(F.struct("partition", "offset")).alias("_f"))
    return first.select(F.col("_f.partition").alias("partition"), F.col("_f.offset").alias("offset"),
                        *COPY_KEYS).select(*PARSED_COLUMNS)


def alert_topic_episodes(deduped: DataFrame) -> DataFrame:
    """Episodes per machine: each open starts one, ended by the machine's next
    row (a close ends it 'closed', another open 'reopened'), else 'open'."""
    w = Window.partitionBy("machine_id").orderBy("emitted_at", "partition", "offset")
    nxt = deduped.select(
        "machine_id", "emitted_at", "temperature_value", "is_alert",
        F.lead("is_alert").over(w).alias("_n_alert"),
        F.lead("emitted_at").over(w).alias("_n_at"),
        F.lead("temperature_value").over(w).alias("_n_value"),
    ).where(F.col("is_alert"))
    closed = F.col("_n_alert") == F.lit(False)
    return nxt.select(
        "machine_id",
        F.col("emitted_at").alias("opened_at"),
        F.col("temperature_value").alias("open_value"),
        F.when(closed, F.col("_n_at")).alias("closed_at"),
        F.when(closed, F.col("_n_value")).alias("close_value"),
        F.when(closed, (F.unix_micros("_n_at") - F.unix_micros("emitted_at")) / 1e6).alias("duration_s"),
        F.when(closed, F.lit("closed")).when(F.col("_n_alert"), F.lit("reopened"))
        .otherwise(F.lit("open")).alias("end_reason"),
    )


def alert_counts_by_machine(records: DataFrame) -> DataFrame:
    """Per record key: records, unreadable ones, repeats, opens, closes and the
    highest opening temperature."""
    parsed = parse_alert_records(records).withColumn(
        "key_text", F.make_valid_utf8(F.col("key").cast("string")))
    kept = alert_topic_dedup(parsed.where("readable").select(*PARSED_COLUMNS)) \
        .select("partition", "offset", F.lit(True).alias("_kept"))
    flagged = parsed.join(kept, ["partition", "offset"], "left")
    own = F.coalesce(F.col("_kept"), F.lit(False)) & (F.col("machine_id") == F.lower(F.col("key_text")))
    return flagged.groupBy(F.col("key_text").alias("machine_id")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(~F.col("readable")).alias("n_unreadable"),
        F.count_if(F.col("readable") & F.col("_kept").isNull()).alias("n_repeats"),
        F.count_if(own & F.col("is_alert")).alias("n_opens"),
        F.count_if(own & ~F.col("is_alert")).alias("n_closes"),
        F.max(F.when(own & F.col("is_alert"), F.col("temperature_value"))).alias("max_temperature"),
    )


def alert_followup(deduped: DataFrame, inspections: DataFrame) -> DataFrame:
    """Per alerted sensor: its opens, and the first verdict at or after the last of them."""
    opens = deduped.where("is_alert").groupBy(F.lower("sensor_id").alias("sensor_id")).agg(
        F.count(F.lit(1)).alias("n_opens"), F.max("emitted_at").alias("last_open_at"))
    verdicts = inspections.where(F.col("faulty").isNotNull()).select(
        F.lower("sensor_id").alias("sensor_id"), F.struct("inspected_at", "inspection_id", "faulty").alias("_v"))
    later = F.when(F.col("_v.inspected_at") >= F.col("last_open_at"), F.col("_v"))
    return opens.join(verdicts, "sensor_id", "left").groupBy("sensor_id", "n_opens", "last_open_at").agg(
        F.min(later).alias("_v")).select(
            "sensor_id", "n_opens", "last_open_at", "_v.inspection_id", "_v.inspected_at", "_v.faulty")


def alert_lag_report(records: DataFrame, appends: DataFrame) -> DataFrame:
    """Per machine: seconds from the close of an alert's window to its arrival on the topic.

    A record's timestamp is the last millisecond of its window.  Of several
    log entries for a record the earliest counts.
    """
    place = ["partition", "offset"]
    logged = appends.join(records.select("topic", *place), ["topic", *place], "left_semi") \
        .groupBy(*place).agg(F.min("appended_at").alias("_at"))
    lag = (F.unix_micros("_at") - F.unix_micros("emitted_at") - 1000) / F.lit(1e6)
    return alert_topic_dedup(alert_topic_parse(records)).join(logged, place, "left").withColumn("_lag", lag) \
        .groupBy("machine_id").agg(
            F.count(F.lit(1)).alias("n_alerts"), F.count_if(F.col("_at").isNull()).alias("n_unlogged"),
            F.min("_lag").alias("min_lag_s"), exact_mean(F.col("_lag")).alias("avg_lag_s"),
            F.max("_lag").alias("max_lag_s"))
