"""Column building blocks: decoding, event times, JSON encoding, labels and offsets."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from haulstream.functions import (bucket_label, clean_name, decode_json, encode_json, is_json_object, offset_columns,
                                  parse_event_time, validate_label_params)
from haulstream.operators.lateness import joint_bounds
from haulstream.sources.topics import speed_events

ABC = StructType([StructField("a", IntegerType()), StructField("b", StringType()), StructField("c", DoubleType())])


def test_decode_edge_cases(spark):
    values = ['{"a":1,"b":"x","c":9007199254740993,"z":1}', '{"a":"1","b":"x"}', '{"a":1.5,"b":7}', '{"A":1}',
              "nope", "", None, '{"a":1,"b":"x","c":2.5', "[1,2]", "null", "{}"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [tuple(r) for r in decode_json(df, ABC).collect()]
    assert got == [(1, "x", 9007199254740992.0), (None, "x", None), (None, "7", None)] + [(None, None, None)] * 8
    valid = [r[0] for r in df.select(is_json_object(F.col("value"))).collect()]
    assert valid == [True, True, True, True, False, False, False, False, False, False, True]


def test_event_time_accepts_one_to_three_fraction_digits_as_utc(spark):
    texts = ["2025-06-02 00:01:37.1", "2025-06-02 00:01:37.12", "2025-06-02 00:01:37.123", "2025-06-02 00:01:37",
             "2025-06-02 00:01:37.123456", "2025-06-02T00:01:37.123", "06/02/2025 00:01:37", "", "n/a",
             "0000-00-00 00:00:00.000", "2025-02-30 00:00:00.000", None]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
               .select(F.unix_micros(parse_event_time("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = int(dt.datetime(2025, 6, 2, 0, 1, 37, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got[:3] == [base + 100_000, base + 120_000, base + 123_000]
    assert got[3:] == [None] * 9


def test_encode_round_trips_the_decoded_speed_event(spark):
    event = {"eventTime": "2025-06-02 00:01:37.5", "eventSource": "s", "truckId": 3, "driverId": 4,
             "driverName": "Zoë \"Q\"", "routeId": 5, "route": "x → y", "speed": 72}
    df = spark.createDataFrame([(json.dumps(event, ensure_ascii=False).encode(),), (b"{}",)], "value binary")
    encoded = [r[0] for r in encode_json(speed_events(df, watermark=None)).collect()]
    assert encoded[1] == "{}"
    back = json.loads(encoded[0])
    assert back.pop("eventTimestamp") == "2025-06-02T00:01:37.500Z"
    assert back == event and "Zoë" in encoded[0] and "→" in encoded[0]
    reread = speed_events(spark.createDataFrame([(encoded[0],)], "value string"), watermark=None)
    assert tuple(reread.collect()[0])[:8] == tuple(event.values())


def test_label_rules(spark):
    vocab = spark.createDataFrame([(i, f"w{i:02d}x") for i in range(101)], "word_id bigint, word string")
    buckets = spark.createDataFrame([(b,) for b in [0, 48, 49, -1, -49, None]], "bucket int")
    words = [r["word"] for r in bucket_label(buckets, "bucket", vocab, 50, 10).orderBy(F.col("bucket").asc_nulls_last())
             .collect()]
    by_bucket = dict(zip([-49, -1, 0, 48, 49, None], words))
    assert by_bucket[0] == "w00xw00xw0" and by_bucket[48] == "w48xw48xw4"
    assert by_bucket[49] == by_bucket[-1] == by_bucket[-49] == by_bucket[None] == "w49xw49xw4"
    wide = bucket_label(buckets.limit(1), "bucket", vocab, 50, 1000).first()["word"]
    assert len(wide) == 1000 and wide == ("w00x" * 250)
    for count, width in [(102, 10), (50, 15), (0, 10)]:
        with pytest.raises(ValueError):
            validate_label_params(count, width)


def test_offset_columns(spark):
    df = offset_columns(spark.createDataFrame([(7,)], "mod bigint"), "mod", 3)
    assert df.columns == ["mod", "mod_ex_1", "mod_ex_2", "mod_ex_3"] and tuple(df.first()) == (7, 8, 9, 10)


def test_clean_name_normalizes_and_trims(spark):
    # Made-up names: one precomposed, one decomposed with padding, one differing only in case.
    df = spark.createDataFrame([("Zoë",), ("  Zoë ",), ("zoë",), (None,)], "n string")
    got = [r[0] for r in df.select(clean_name("n")).collect()]
    assert got == ["Zo\u00eb", "Zo\u00eb", "zo\u00eb", None]


def test_only_whole_json_objects_decode(spark):
    good = '{"a":1,"b":"x"}'
    bad = [good + ',"x":1', good + ' , "x":{"y":2}', good + ',"end":7', good + ',"v":{"a":9}', good + '],"x":[1',
           good + " junk", good + good, good + "}", "{'a':1}", '{"a":1,"b":"tab\there"}', "[1]", "null", "", None, good[:-1]]
    df = spark.createDataFrame([(text,) for text in [good, "{}", '{"a":NaN}', *bad]], "value string")
    schema = StructType([StructField("a", IntegerType()), StructField("b", StringType())])
    got = [tuple(row) for row in decode_json(df, schema, valid_col="valid").select("a", "b", "valid").collect()]
    assert got[:2] == [(1, "x", True), (None, None, True)]
    assert got[2][0] is None
    assert got[3:] == [(None, None, False)] * len(bad)


def test_objects_with_members_after_nested_ones_decode(spark):
    df = spark.createDataFrame([('{"n":{"x":1},"a":1,"l":[{"y":2},{"y":3}],"b":"}, {"}',), ('{"b":"},","a":2}',)], "value string")
    schema = StructType([StructField("a", IntegerType()), StructField("b", StringType())])
    got = [tuple(row) for row in decode_json(df, schema, valid_col="valid").select("a", "b", "valid").collect()]
    assert got == [(1, "}, {", True), (2, "},", True)]


def test_years_have_four_digits(spark):
    df = spark.createDataFrame([("+12025-06-02 10:00:00.000",), ("2025-06-02 10:00:00.000",)], "t string")
    assert [row[0] for row in df.select(parse_event_time("t").isNull()).collect()] == [True, False]


def test_bounds_of_many_batches(spark):
    maxima = {k: k * 1_000_000 for k in range(100_000)}
    bounds = joint_bounds(spark, [maxima], dt.timedelta(0))
    assert bounds.table.count() == 100_000
    assert bounds.final_watermark == 99_999_000_000
