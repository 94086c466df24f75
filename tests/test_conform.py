from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from wardhouse.functions import conform as C


def test_event_time_reads_iso_and_us_and_rejects_junk(spark):
    rows = [
        ("2020-02-29T10:59:00Z",),
        ("02/29/2020 11:01:00 PM",),
        ("13/01/2020 01:00:00 AM",),
        ("not recorded",),
        ("",),
        (None,),
        ("2020-02-30T10:00:00Z",),
    ]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(C.event_time("s")).collect()]
    assert got == [
        datetime(2020, 2, 29, 10, 59),
        datetime(2020, 2, 29, 23, 1),
        None,
        None,
        None,
        None,
        None,
    ]


def test_feed_time_reads_millisecond_iso(spark):
    df = spark.createDataFrame([("2020-04-03 04:54:05.250",), ("pending",)], "s string")
    got = [r[0] for r in df.select(C.feed_time("s")).collect()]
    assert got == [datetime(2020, 4, 3, 4, 54, 5, 250000), None]


def test_hour_boundaries_count_crossings(spark):
    pairs = [
        (datetime(2020, 1, 1, 10, 59), datetime(2020, 1, 1, 11, 1), 1),
        (datetime(2020, 1, 1, 10, 0), datetime(2020, 1, 1, 10, 59), 0),
        (datetime(2020, 1, 1, 11, 1), datetime(2020, 1, 1, 10, 59), -1),
        (datetime(2019, 12, 31, 23, 30), datetime(2020, 1, 2, 0, 10), 25),
        (None, datetime(2020, 1, 1), None),
    ]
    df = spark.createDataFrame(
        [(a, b) for a, b, _ in pairs], "a timestamp_ntz, b timestamp_ntz"
    )
    got = [r[0] for r in df.select(C.hour_boundaries("a", "b")).collect()]
    assert got == [p[2] for p in pairs]


def test_money_rounds_half_up_on_decimal_text(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-12.345,), (None,)], "x double")
    got = [r[0] for r in df.select(C.money("x")).collect()]
    assert got == [Decimal("1.01"), Decimal("2.68"), Decimal("-12.35"), None]


def test_money_text_empty_is_zero_and_non_numbers_are_null(spark):
    df = spark.createDataFrame([("",), ("12.3437",), ("N/A",), ("12,50",), ("1.2.3",), ("7",)], "s string")
    got = df.select(C.money_text("s"), C.is_decimal_text("s")).collect()
    assert [r[0] for r in got] == [Decimal("0.00"), Decimal("12.34"), None, None, None, Decimal("7.00")]
    assert [r[1] for r in got] == [True, True, False, False, False, True]


def test_date_key_and_covid_flag(spark):
    df = spark.createDataFrame([(date(2020, 2, 29), "COVID-19"), (date(2019, 1, 5), "covid-19 infection"), (date(2019, 1, 5), "Flu")], "d date, t string")
    got = df.select(C.date_key("d"), C.covid_flag("t")).collect()
    assert [tuple(r) for r in got] == [(20200229, "Yes"), (20190105, "Yes"), (20190105, "No")]


def test_text_length_drops_trailing_spaces_only(spark):
    df = spark.createDataFrame([("ab  ",), ("  ab",), ("é",)], "s string")
    assert [r[0] for r in df.select(C.text_length("s")).collect()] == [2, 4, 1]


def test_encounter_class_is_trimmed_lower_case(spark):
    df = spark.createDataFrame([("Wellness ",), ("AMBULATORY",)], "c string")
    assert [r[0] for r in df.select(C.encounter_class("c")).collect()] == ["wellness", "ambulatory"]


def test_parse_is_independent_of_later_columns(spark):
    df = spark.createDataFrame([("2020-01-01T00:00:00Z",)], "s string")
    assert df.select(F.year(C.event_time("s"))).first()[0] == 2020


def test_times_keep_their_wall_clock_in_every_session_zone(spark):
    from datetime import datetime

    from wardhouse.functions.conform import event_time
    from wardhouse.operators.merge import as_of_literal

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on that day was skipped in New York.
        row = spark.createDataFrame([("2020-03-08T02:30:00Z",)], "t string").select(event_time("t").alias("a"), as_of_literal(datetime(2018, 1, 1)).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.a, row.b) == (datetime(2020, 3, 8, 2, 30), datetime(2018, 1, 1))


def test_money_text_rounds_once(spark):
    df = spark.createDataFrame([("0.00499999999999",), ("0.005",), ("-0.005",)], "s string")
    assert [str(r[0]) for r in df.select(C.money_text("s")).collect()] == ["0.00", "0.01", "-0.01"]


def test_packed_keys_stay_apart_and_come_back(spark):
    # Made-up keys: a UUID, texts that look like one, and the characters of its 16 bytes.
    keys = ["00000000-0000-4000-8000-00000000000a", "00000000-0000-4000-8000-00000000000A", "00000000-0000-4000-8000-00000000000a\n", "0000000000004000800000000000000a", "", "ü 7", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string").withColumn("p", C.packed_key("k"))
    got = df.select("p", C.unpacked_key("p")).collect()
    assert [r[1] for r in got] == keys
    assert len({r[0] and bytes(r[0]) for r in got}) == len(keys) and len(got[0][0]) == 17
