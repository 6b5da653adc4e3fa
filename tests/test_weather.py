"""Weather records built to the fixed-width layout."""

from __future__ import annotations

import datetime as dt

import pytest

from spindle.operators import weather as wx
from tests.rows import as_list, as_set


def record(station="100000", date="19500101", temp="+0010", quality="1", tail="X" * 20):
    # Positions 1-4 filler, 5-10 station, 11-15 WBAN, 16-23 date, 24-27 time, 28-87 filler,
    # 88-92 temperature, 93 quality, then an additional section.
    line = "0000" + station + "99999" + date + "1200" + "0" * 60 + temp + quality + tail
    assert len(line) >= 93
    return line


@pytest.fixture
def records(spark):
    rows = [
        ("100000-99999-1950", record(temp="+0311", quality="1")),
        ("100000-99999-1950", record(temp="+0400", quality="2")),
        ("100000-99999-1950", record(temp="+9999", quality="1")),
        ("100000-99999-1950", record(temp="-9999", quality="5")),
        ("100000-99999-1951", record(date="19510505", temp="-0020", quality="0")),
        ("100000-99999-1951", record(date="19510506", temp="-0010", quality="9")),
        ("100000-99999-1953", record(date="19510507", temp="+0500", quality="4")),
        ("100001-99999-1951", record(station="100001", date="19510101", temp="+0100", quality="1")),
    ]
    return spark.createDataFrame(
        [(f, l, dt.datetime(1960, 1, 1)) for f, l in rows], "file string, line string, loaded_at timestamp"
    )


def test_max_temperature(records):
    assert as_set(wx.max_temperature(records)) == {("1950", 311), ("1951", 500)}


def test_all_negative_year_has_negative_maximum(spark, records):
    only_1951_negative = records.filter(~records.line.contains("+0500") & ~records.line.contains("+0100"))
    assert ("1951", -10) in as_set(wx.max_temperature(only_1951_negative))


def test_valid_readings_keep_minus_9999(records):
    got = as_set(wx.valid_readings(records))
    assert ("1950", -9999, "5") in got
    assert all(t != 9999 for _, t, _ in got)
    assert ("1950", 400, "2") not in got


def test_short_record_fails(spark):
    # A made-up record one character too short.
    df = spark.createDataFrame([("f-1950", "0" * 92)], "file string, line string")
    with pytest.raises(Exception, match="shorter than 93"):
        wx.max_temperature(df).collect()


def test_quality_report(records):
    got = {(y, q): (n, m, u) for y, q, n, m, u in as_list(wx.quality_report(records))}
    assert got[("1950", "1")] == (2, 1, True)
    assert got[("1950", "2")] == (1, 0, False)


def test_late_records(records):
    got = as_list(wx.late_records(records))
    assert got == [("100000-99999-1953", "100000", dt.date(1951, 5, 7), dt.datetime(1960, 1, 1), 2)]


def test_dedupe_keeps_smallest_file(spark):
    line = record()
    df = spark.createDataFrame([("b-1950", line), ("a-1950", line), ("b-1950", line)], "file string, line string")
    assert as_list(wx.dedupe_records(df)) == [(line, 3, "a-1950")]


def test_station_year_maximum(records):
    got = as_set(wx.max_temperature_per_station_year(records))
    assert ("100001", "1951", 100) in got and ("100000", "1951", 500) in got


def test_temperature_range(records):
    got = {r[0]: r[1:] for r in as_list(wx.temperature_range(records))}
    assert got["1950"] == (-9999, 311, (311 - 9999) / 2, 2)
    assert got["1951"] == (-20, 500, (-20 - 10 + 500 + 100) / 4, 4)


def test_late_record_with_impossible_date_is_still_reported(spark):
    # A made-up record dated 30 February 1950, filed under 1952.
    df = spark.createDataFrame([("s-1952", record(date="19500230"), dt.datetime(1953, 1, 1))], "file string, line string, loaded_at timestamp")
    assert as_list(wx.late_records(df)) == [("s-1952", "100000", None, dt.datetime(1953, 1, 1), 2)]


def test_station_quality(records):
    got = {(s, y): rest for s, y, *rest in as_list(wx.station_quality(records))}
    assert got[("100000", "1950")] == [4, 2, 1, 1]
    assert got[("100001", "1951")] == [1, 1, 0, 0]
