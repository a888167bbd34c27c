"""Payload validation against a brute-force twin, on stored and hand-made records."""

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from plantwatch.functions.validation import USUAL_PATTERN, payload_text
from plantwatch.operators import ingest
from plantwatch.schemas import RAW_RECORD
from plantwatch.sources import tables
from tests.reading_rules import classify

T0 = datetime(2026, 5, 4, 6, 0, 0, tzinfo=timezone.utc)
GOOD = ('{"sensorId":"00000000-0000-0000-0001-000000000001",'
        '"machineId":"00000000-0000-0000-0000-000000000001",'
        '"type":"TEMPERATURE","value":96.5,"timestamp":"2025-01-01T03:00:01.123456"}')

# Made-up payloads for the test, each changing the good reading in one way.
HAND_MADE = [
    GOOD,
    GOOD.replace("00000000-0000-0000-0001", "ABCDEF00-0000-0000-0001"),
    GOOD.replace("96.5", '"1.5"'),
    GOOD.replace("96.5", '"NaN"'),
    GOOD.replace(',"value":96.5', ""),
    GOOD.replace("96.5", "null"),
    GOOD.replace("03:00:01.123456", "03:00"),
    GOOD.replace(".123456", ".123456Z"),
    GOOD + " trailing text",
    GOOD + "\r\n\r\n",
    GOOD.replace(".123456", ".123456789"),
    GOOD[:40],
    "",
    "[1,2]",
    GOOD.replace('"', "'"),
    GOOD.replace("}", ',"extra":1}'),
    GOOD.replace("TEMPERATURE", "HUMIDITY"),
    GOOD.replace("TEMPERATURE", "temperature"),
    GOOD.replace("TEMPERATURE", "TEMPERATURE "),
    GOOD.replace("00000000-0000-0000-0001-000000000001", "abc"),
    GOOD.replace("96.5", "true"),
    GOOD.replace("2025-01-01T03:00:01.123456", "2025-01-01"),
    GOOD.replace("T03", " 03"),
    GOOD.replace(".123456", ".123456+03:00"),
    "null",
    GOOD.replace('"type":"TEMPERATURE",', ""),
    GOOD.replace('"TEMPERATURE"', "1"),
    GOOD.replace('"2025-01-01T03:00:01.123456"', "[2025,1,1,3,0,1]"),
    GOOD.replace("96.5", "NaN"),
    GOOD.replace("2025-01-01T03", "2025-13-01T03"),
    '{"sensorId":"a","sensorId":"b"}',
    GOOD.replace("{", "{\n  ").replace(",", ",\n  "),
    *[GOOD.replace("96.5", number) for number in (
        "0", "-0", "-0.0", "-0.5", "-12.25", "007", "1.", "1e3", "123456789.123456", "1234567890.1", "0.1234567")],
    GOOD.replace("2025-01-01T03", "2025-02-30T03"),
    GOOD.replace("2025-01-01T03:00:01.123456", "2025-01-01T03:00:01.1234567890"),
    None,
]


def _records(spark, payloads):
    rows = [
        (None, None if p is None else p.encode("utf-8"), "t", 0, i, T0, 0)
        for i, p in enumerate(payloads)
    ]
    rows.append((None, bytes([0x7B, 0xFF, 0xFE, 0x00, 0x7D]), "t", 0, len(rows), T0, 0))
    return spark.createDataFrame(rows, RAW_RECORD)


def _check_against_twin(records):
    cls = ingest.classified(records).select("offset", "partition", "reason", "sensor_id", "machine_id",
                                            "sensor_type", "value", "reading_ts")
    raw = {(r.partition, r.offset): r.value for r in records.select("partition", "offset", "value").collect()}
    got = {(r.partition, r.offset): r for r in cls.collect()}
    assert len(got) == len(raw)
    mismatches = []
    for key, payload in raw.items():
        reason, fields = classify(None if payload is None else bytes(payload))
        row = got[key]
        if row.reason != reason:
            mismatches.append((key, payload[:120] if payload else payload, row.reason, reason))
            continue
        if fields:
            sid, mid, typ, val, ts = fields
            same_value = (math.isnan(val) and math.isnan(row.value)) or val == row.value
            if (row.sensor_id, row.machine_id, row.sensor_type, row.reading_ts) != (sid, mid, typ, ts) \
                    or not same_value:
                mismatches.append((key, payload[:120], row, fields))
    assert not mismatches, mismatches[:10]


def test_hand_made_payloads(spark):
    _check_against_twin(_records(spark, HAND_MADE))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_records_match_twin(spark, request, folder):
    _check_against_twin(tables.sensor_records(spark, request.getfixturevalue(folder)))


def test_readings_plus_rejects_equal_records(spark, odd_dir):
    rec = tables.sensor_records(spark, odd_dir)
    r = ingest.ingest_readings(rec)
    j = ingest.rejected_readings(rec)
    assert r.count() + j.count() == rec.count()
    keys = r.select("partition", "offset").union(j.select("partition", "offset"))
    assert keys.distinct().count() == rec.select("partition", "offset").distinct().count()


def test_expected_fields_of_good_reading(spark):
    row = ingest.ingest_readings(_records(spark, [GOOD])).collect()[0]
    assert row.sensor_id == "00000000-0000-0000-0001-000000000001"
    assert row.value == 96.5
    assert row.reading_ts == datetime(2025, 1, 1, 3, 0, 1, 123456)
    assert row.event_time.replace(tzinfo=timezone.utc) == T0 or row.event_time == T0.replace(tzinfo=None)


def test_usual_payloads_are_not_parsed_as_json(spark):
    """Ids in capitals are usual too; white space or another order of the fields is not."""
    other = ['{' + GOOD[1:].replace(",", ", "), GOOD.replace('"type":"TEMPERATURE",', "")[:-1] + ',"type":"TEMPERATURE"}']
    records = _records(spark, [GOOD, HAND_MADE[1], *other])
    usual = records.where(payload_text(F.col("value")).rlike(USUAL_PATTERN))
    assert sorted(r.offset for r in usual.collect()) == [0, 1]
    found = ingest.ingest_readings(records).where("offset <> 1").drop("offset")
    assert found.count() == 3 and found.distinct().count() == 1


def test_reject_payload_text_and_null(spark):
    rej = ingest.rejected_readings(_records(spark, [None, "null", ""])).orderBy("offset").collect()
    assert [r.reason for r in rej[:3]] == ["null_payload", "null_payload", "not_json"]
    assert rej[0].payload is None and rej[1].payload == "null"
    assert rej[3].reason == "not_json" and "�" in rej[3].payload


def test_nine_fraction_digits_are_cut(spark):
    p = GOOD.replace(".123456", ".123456789")
    row = ingest.ingest_readings(_records(spark, [p])).collect()[0]
    assert row.reading_ts == datetime(2025, 1, 1, 3, 0, 1, 123456)


def test_missing_value_can_reject(spark):
    p = GOOD.replace(',"value":96.5', "")
    assert ingest.ingest_readings(_records(spark, [p]), missing_value=None).count() == 0
    assert ingest.ingest_readings(_records(spark, [p])).select(F.first("value")).first()[0] == 0.0
