"""UTC conversion of logged local stamps against Python's datetime, on
generated stamps including impossible dates, bad times and odd offsets."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.functions.columns import log_date, utc_log_date, utc_log_seconds

MONTHS = ["Jan", "feb", "MAR", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec", "Foo"]

STAMPS = st.tuples(
    st.integers(0, 32), st.sampled_from(MONTHS), st.integers(1999, 2031),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    st.sampled_from(["+", "-", "x"]), st.integers(0, 14), st.sampled_from([0, 30, 45, 75]),
)


def _expected(stamp):
    day, mon, year, hh, mi, ss, sign, oh, om = stamp
    text = "%02d/%s/%04d:%02d:%02d:%02d" % (day, mon, year, hh, mi, ss)
    zone = "%s%02d%02d" % (sign, oh, om)
    try:
        local = dt.datetime.strptime(text, "%d/%b/%Y:%H:%M:%S")
    except ValueError:
        local = None
    try:
        date_only = dt.datetime.strptime(text[:11], "%d/%b/%Y").date()
    except ValueError:
        date_only = None
    if local is None or sign not in "+-":
        return text, zone, date_only, None, None
    utc = local - (1 if sign == "+" else -1) * dt.timedelta(hours=oh, minutes=om)
    seconds = int((utc - dt.datetime(1970, 1, 1)).total_seconds())
    return text, zone, date_only, utc.date(), seconds


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(STAMPS, min_size=1, max_size=50))
def test_utc_conversion_matches_python(spark, stamps):
    expected = [_expected(s) for s in stamps]
    df = spark.createDataFrame([(e[0], e[1]) for e in expected], "date_time string, zone string")
    got = df.select(log_date("date_time").alias("d"), utc_log_date("date_time", "zone").alias("u"),
                    utc_log_seconds("date_time", "zone").alias("s")).collect()
    for row, (text, zone, date_only, utc_day, seconds) in zip(got, expected):
        assert (row.d, row.u, row.s) == (date_only, utc_day, seconds), (text, zone)


def test_a_few_fixed_stamps(spark):
    df = spark.createDataFrame([("31/Dec/2021:23:30:00", "-0500"), ("01/jan/2022:00:30:00", "+0100")],
                               "date_time string, zone string")
    got = [tuple(r) for r in df.select(utc_log_date("date_time", "zone"), F.year(log_date("date_time"))).collect()]
    assert got == [(dt.date(2022, 1, 1), 2021), (dt.date(2021, 12, 31), 2022)]
