"""A plain-Python statement of the reading rules, record by record.

It is a brute-force twin of the Spark validation, used only to check it.
"""

import json
import math
import re
from datetime import datetime

FIELDS = {"sensorId", "machineId", "type", "value", "timestamp"}
TYPES = {"TEMPERATURE", "PRESSURE", "VIBRATION"}
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
NUMBER_TEXT = re.compile(r"NaN|[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")
TIME = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2})(:([0-9]{2})([.]([0-9]{1,9}))?)?Z?")
WS = " \t\n\r"


class _Dup(Exception):
    pass


def _pairs(items):
    keys = [k for k, _ in items]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(items)


def _reject_constant(name):
    raise ValueError(name)


def parse_time(text):
    m = TIME.fullmatch(text)
    if not m:
        return None
    date, hh, mm, _, ss, _, frac = m.groups()
    frac = (frac or "").ljust(9, "0")[:6]
    try:
        return datetime.strptime(f"{date} {hh}:{mm}:{ss or '00'}.{frac}", "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None


def classify(raw: bytes | None, missing_value=0.0):
    """(reason, fields) where fields = (sensor_id, machine_id, type, value, reading_ts)."""
    if raw is None:
        return "null_payload", None
    text = raw.decode("utf-8", errors="replace")
    try:
        doc, _ = json.JSONDecoder(object_pairs_hook=_pairs, parse_constant=_reject_constant) \
            .raw_decode(text.lstrip(WS))
    except (ValueError, _Dup):
        return "not_json", None
    if doc is None:
        return "null_payload", None
    if not isinstance(doc, dict):
        return "not_json", None
    if set(doc) - FIELDS:
        return "unknown_field", None
    for f in ("sensorId", "machineId", "type", "timestamp"):
        if doc.get(f) is None:
            return "missing_field", None
    for f in ("sensorId", "machineId"):
        if not (isinstance(doc[f], str) and UUID.fullmatch(doc[f])):
            return "bad_id", None
    if not (isinstance(doc["type"], str) and doc["type"] in TYPES):
        return "bad_type", None
    v = doc.get("value")
    if v is None:
        value = missing_value
        if value is None:
            return "bad_value", None
    elif isinstance(v, bool):
        return "bad_value", None
    elif isinstance(v, (int, float)):
        value = float(v)
    elif isinstance(v, str) and NUMBER_TEXT.fullmatch(v):
        value = float(v) if v != "NaN" else math.nan
    else:
        return "bad_value", None
    ts = parse_time(doc["timestamp"]) if isinstance(doc["timestamp"], str) else None
    if ts is None:
        return "bad_time", None
    return None, (doc["sensorId"].lower(), doc["machineId"].lower(), doc["type"], value, ts)
