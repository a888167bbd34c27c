"""Validation of raw JSON readings, entirely as column expressions.

A payload as producers write it, with the five fields in their usual order and
no white space, is recognised by one pattern and cut at its quotes.  Any other
payload is parsed once into a VARIANT, on which field presence, JSON types and
text forms are checked; that takes several times as long, with the same result
for a payload of either form.  The work never leaves the JVM.

Rules for a valid reading:

* UTF-8 JSON holding one object; white space between tokens is allowed and
  anything after the closing brace is ignored.
* Exactly the fields sensorId, machineId, type, value and timestamp.
* Both ids are 8-4-4-4-12 hexadecimal UUIDs in any case; they come out
  lower-case.
* type is exactly TEMPERATURE, PRESSURE or VIBRATION.
* value is a JSON number, or a string holding a decimal number or NaN; a
  missing or null value becomes ``missing_value`` (0.0 by default).
* timestamp is local wall-clock text ``yyyy-MM-ddTHH:mm[:ss[.f{1,9}]][Z]``;
  fractions beyond microseconds are cut and a final Z is ignored.

Rejected records get the first reason that applies, in the order of
``REJECT_REASONS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.config import SENSOR_TYPES

FIELDS = ("sensorId", "machineId", "type", "value", "timestamp")
REQUIRED_FIELDS = ("sensorId", "machineId", "type", "timestamp")

REJECT_REASONS = (
    "null_payload",
    "not_json",
    "unknown_field",
    "missing_field",
    "bad_id",
    "bad_type",
    "bad_value",
    "bad_time",
)

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
NUMBER_TEXT_PATTERN = r"^(NaN|[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\z"
TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2})(:([0-9]{2})([.]([0-9]{1,9}))?)?Z?\z"

_UUID = UUID_PATTERN[1:-2]
# Numbers that are exact in a double's cast from text and from JSON alike; others, such as -0, are left to the parser.
USUAL_PATTERN = (
    rf'^\{{"sensorId":"{_UUID}","machineId":"{_UUID}","type":"({"|".join(SENSOR_TYPES)})",'
    r'"value":(0|-?[1-9][0-9]{0,8})([.][0-9]{1,6})?,"timestamp":"[0-9T:.Z-]+"\}\z')
_SENSOR, _MACHINE, _TYPE, _VALUE, _TIME = 3, 7, 11, 14, 17  # places of the values between the quotes

_NUMERIC_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def payload_text(value: Column) -> Column:
    """The record value as UTF-8 text, invalid bytes replaced; null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def _field(obj: Column, name: str) -> Column:
    return F.element_at(obj, F.lit(name))


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def parse_time_text(text: Column) -> Column:
    """Local timestamp (timestamp_ntz) from reading time text, or null if invalid.

    One pattern check validates the shape; the pattern fixes every position,
    so the parts are then cut out by position, which is much cheaper than
    extracting regex groups.
    """
    core = F.when(text.endswith(F.lit("Z")), F.substr(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    n = F.length(core)
    secs = F.when(n >= 19, F.substring(core, 18, 2)).otherwise(F.lit("00"))
    frac = F.when(n >= 21, F.substring(core, 21, 9)).otherwise(F.lit(""))
    micros = F.substring(F.rpad(frac, 6, "0"), 1, 6)
    normalized = F.concat(F.substring(core, 1, 10), F.lit(" "), F.substring(core, 12, 5), F.lit(":"), secs,
                          F.lit("."), micros)
    return F.when(text.rlike(TIME_PATTERN), normalized.try_cast("timestamp_ntz"))


def classify_records(raw: DataFrame, missing_value: float | None = 0.0) -> DataFrame:
    """Add the parsed reading columns and a ``reason`` (null when valid).

    Adds: payload, reason, sensor_id, machine_id, sensor_type, value (double,
    replacing the raw bytes), reading_ts.  ``missing_value=None`` rejects
    readings without a value.  The payload is parsed once per record.
    """
    staged = (
        raw.withColumn("payload", payload_text(F.col("value")))
        .withColumn("_null_record", F.col("value").isNull())
        .withColumn("_usual", F.coalesce(F.col("payload").rlike(USUAL_PATTERN), F.lit(False)))
        .withColumn("_part", F.when(F.col("_usual"), F.split("payload", '"')))
        .withColumn("_doc", F.try_parse_json(F.when(~F.col("_usual"), F.col("payload"))))
        .withColumn("_obj", F.col("_doc").try_cast("map<string,variant>"))
        .select(
            "*",
            _field(F.col("_obj"), "sensorId").alias("_sensor"),
            _field(F.col("_obj"), "machineId").alias("_machine"),
            _field(F.col("_obj"), "type").alias("_type"),
            _field(F.col("_obj"), "value").alias("_value"),
            _field(F.col("_obj"), "timestamp").alias("_time"),
        )
        .select(
            "*",
            _vtype(F.col("_value")).alias("_value_kind"),
            F.when(F.col("_usual"), F.col("_part")[_TIME])
            .when(_vtype(F.col("_time")) == "STRING", _as_string(F.col("_time"))).alias("_time_text"),
        )
        .withColumn("_reading_ts", parse_time_text(F.col("_time_text")))
    )

    def present(name: str) -> Column:
        return F.col(name).isNotNull() & ~F.is_variant_null(F.col(name))

    def id_ok(name: str) -> Column:
        return F.coalesce(
            (_vtype(F.col(name)) == "STRING") & _as_string(F.col(name)).rlike(UUID_PATTERN), F.lit(False))

    known = F.array(*[F.lit(f) for f in FIELDS])
    type_ok = F.coalesce(
        (_vtype(F.col("_type")) == "STRING") & _as_string(F.col("_type")).isin(*SENSOR_TYPES), F.lit(False))
    value_missing = ~present("_value")
    value_ok = F.col("_value_kind").rlike(_NUMERIC_VARIANT) | (
        (F.col("_value_kind") == "STRING") & _as_string(F.col("_value")).rlike(NUMBER_TEXT_PATTERN)
    )
    value_ok = F.coalesce(value_ok, F.lit(False))
    if missing_value is not None:
        value_ok = value_ok | value_missing

    reason = (
        F.when(F.col("_usual"), F.when(F.col("_reading_ts").isNull(), F.lit("bad_time")))
        .when(F.col("_null_record") | F.is_variant_null(F.col("_doc")), F.lit("null_payload"))
        .when(F.col("_obj").isNull(), F.lit("not_json"))
        .when(F.size(F.array_except(F.map_keys(F.col("_obj")), known)) > 0, F.lit("unknown_field"))
        .when(~(present("_sensor") & present("_machine") & present("_type") & present("_time")),
              F.lit("missing_field"))
        .when(~(id_ok("_sensor") & id_ok("_machine")), F.lit("bad_id"))
        .when(~type_ok, F.lit("bad_type"))
        .when(~value_ok, F.lit("bad_value"))
        .when(F.col("_reading_ts").isNull(), F.lit("bad_time"))
    )

    number = F.try_variant_get(F.col("_value"), "$", "double")
    if missing_value is None:
        value_col = number
    else:
        value_col = F.when(value_missing, F.lit(float(missing_value))).otherwise(number)

    def usual_or(place: int, other: Column) -> Column:
        return F.when(F.col("_usual"), F.col("_part")[place]).otherwise(other)

    # The results are produced by a generator over a one-element array: a
    # filter on them (such as reason IS NULL) cannot be pushed below a
    # generator, so the optimizer never inlines the parse into the filter
    # and each payload is parsed exactly once.  Spark compiles the generator
    # only while no expression in it takes a lambda function.
    results = F.struct(
        reason.alias("reason"),
        F.lower(usual_or(_SENSOR, _as_string(F.col("_sensor")))).alias("sensor_id"),
        F.lower(usual_or(_MACHINE, _as_string(F.col("_machine")))).alias("machine_id"),
        usual_or(_TYPE, _as_string(F.col("_type"))).alias("sensor_type"),
        F.when(F.col("_usual"), F.btrim(F.col("_part")[_VALUE], F.lit(":,")).try_cast("double"))
        .otherwise(value_col.cast("double")).alias("value"),
        F.col("_reading_ts").alias("reading_ts"),
    )
    out = staged.select(
        *[c for c in raw.columns if c != "value"],
        F.col("payload"),
        F.inline(F.array(results)),
    )
    return out
