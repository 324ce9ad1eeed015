"""JSON decoding and encoding rules, on payloads built here.

Every payload below is made up for the test; several are deliberately
broken (truncated, wrong case, quoted numbers, junk) to exercise the rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taxiwave.functions import codec, money
from taxiwave.functions.timeconv import to_epoch_millis
from taxiwave.sources import topics

RIDE_OK = ('{"PULocationID": 186, "DOLocationID": 79, "trip_distance": 1.72, '
           '"total_amount": 17.31, "tpep_pickup_datetime": 1730429702000}')


def decode_one(spark, payload):
    df = spark.createDataFrame([(payload,)], "value string")
    return codec.decode_rides(df).first()


def test_well_formed_ride_decodes(spark):
    r = decode_one(spark, RIDE_OK)
    assert r.decodable
    assert (r.PULocationID, r.DOLocationID, r.trip_distance, r.total_amount,
            r.tpep_pickup_datetime) == (186, 79, 1.72, 17.31, 1730429702000)


def test_quoted_and_integral_decimal_numbers_read_as_numbers(spark):
    r = decode_one(spark, '{"PULocationID": "12", "DOLocationID": 7.0, "trip_distance": "2.5",'
                          ' "total_amount": 3, "tpep_pickup_datetime": "1000"}')
    assert (r.PULocationID, r.DOLocationID, r.trip_distance, r.total_amount,
            r.tpep_pickup_datetime) == (12, 7, 2.5, 3.0, 1000)


def test_names_are_case_sensitive_and_extra_keys_ignored(spark):
    r = decode_one(spark, '{"pulocationid": 5, "DOLocationID": 1, "note": "x",'
                          ' "tpep_pickup_datetime": 1}')
    assert r.decodable and r.PULocationID is None and r.DOLocationID == 1


def test_non_objects_are_undecodable(spark):
    for payload in ['{"PULocationID": 1, "DOLo', "[1, 2]", "42", "", None]:
        r = decode_one(spark, payload)
        assert not r.decodable, payload


def test_fractional_zone_is_null(spark):
    assert decode_one(spark, '{"PULocationID": 1.5}').PULocationID is None


def test_strict_reasons(spark):
    cases = [
        (RIDE_OK, None),
        ('{"PULocationID": 1', "not_json"),
        ("[1]", "not_json"),
        ('{"PULocationID": 1, "DOLocationID": 2, "trip_distance": 1, "total_amount": 1}',
         "missing_key"),
        (RIDE_OK[:-1] + ', "VendorID": 2}', "extra_key"),
        (RIDE_OK.replace("PULocationID", "pulocationid"), "missing_key"),
    ]
    df = spark.createDataFrame([(p,) for p, _ in cases], "value string")
    got = [r[0] for r in df.select(codec.strict_ride_reason(F.col("value"))).collect()]
    assert got == [want for _, want in cases]


AWKWARD = [
    # Payloads made up for this test, with the strict decoder's reason and whether the windowed jobs count them.
    (RIDE_OK.encode(), None, True),
    ((RIDE_OK + " \n").encode(), None, True),
    ((RIDE_OK + " x").encode(), "not_json", False),
    ((RIDE_OK + "]").encode(), "not_json", False),
    ((RIDE_OK + RIDE_OK).encode(), "not_json", False),
    ((RIDE_OK + "," + RIDE_OK).encode(), "not_json", False),
    (RIDE_OK.replace('"', "'").encode(), "not_json", False),
    (RIDE_OK.replace("186", '"\udcff"').encode(errors="surrogateescape"), "not_json", False),
    (("[" + RIDE_OK + "]").encode(), "not_json", False),
    (b"null", "not_json", False), (b"", "not_json", False), (None, "not_json", False),
    (RIDE_OK.replace("{", '{"PULocationID": 7, ').encode(), None, True),
    (RIDE_OK.replace("1730429702000", "1730429702000000").encode(), None, False),
    (RIDE_OK.replace("1730429702000", "null").encode(), None, False),
    (RIDE_OK.replace("17.31", "2500000000000.75").encode(), None, True),
]


def test_every_record_is_either_counted_or_quarantined(spark):
    rows = [("rides", 0, i, dt.datetime(2025, 10, 1), value) for i, (value, _, _) in enumerate(AWKWARD)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    reasons = [r[0] for r in records.orderBy("offset").select(codec.strict_ride_reason(codec.payload_text("value"))).collect()]
    assert reasons == [reason for _, reason, _ in AWKWARD]
    counted = {r.offset for r in topics.ride_records(records).where("decodable AND event_ts IS NOT NULL").collect()}
    rejected = {r.offset for r in topics.ride_reject_rows(records).collect()}
    assert counted == {i for i, (_, _, timed) in enumerate(AWKWARD) if timed}
    assert counted | rejected == set(range(len(AWKWARD))) and not counted & rejected
    total = topics.ride_records(records).where("event_ts IS NOT NULL").agg(money.exact_sum(F.col("total_amount"))).first()[0]
    assert total == 2500000000000.75 + 17.31 * 3


def test_nearly_integral_numbers_are_not_integers(spark):
    found = spark.createDataFrame([("3.0000001",), ("3.0",), ("3e0",), ("-2",), ("3.5",), ("99999999999",)], "s string")
    assert [r[0] for r in found.select(codec.as_integral(F.col("s"))).collect()] == [None, 3, 3, -2, None, None]


def test_a_quoted_true_is_no_distance(spark):
    values = ['{"trip_distance": true}', '{"trip_distance": "true"}', '{"trip_distance": "7"}', '{"trip_distance": "false"}']
    decoded = codec.decode_green(spark.createDataFrame([(v,) for v in values], "value string"))
    assert [r[0] for r in decoded.select(codec.lenient_distance(F.col("_distance_text"))).collect()] == [1.0, 0.0, 7.0, 0.0]


def test_lenient_distance(spark):
    cases = [('{"trip_distance": 6.5}', 6.5), ('{"trip_distance": "6.5"}', 6.5),
             ('{"trip_distance": "abc"}', 0.0), ('{"trip_distance": ""}', 0.0),
             ('{"trip_distance": true}', 1.0), ('{"trip_distance": false}', 0.0),
             ('{"trip_distance": [1]}', 0.0), ('{"trip_distance": null}', 0.0), ("{}", 0.0)]
    df = spark.createDataFrame([(p,) for p, _ in cases], "value string")
    text = F.get_json_object(F.col("value"), "$.trip_distance")
    got = [r[0] for r in df.select(codec.lenient_distance(text)).collect()]
    assert got == [want for _, want in cases]


def test_strict_wall_clock_accepts_one_format(spark):
    cases = [("2025-10-05 12:00:00", dt.datetime(2025, 10, 5, 12)),
             ("2025-10-05T12:00:00", None), ("2025-10-05", None), ("", None), (None, None),
             ("2025-13-05 12:00:00", None)]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = [r[0] for r in df.select(codec.strict_wall_clock(F.col("s"))).collect()]
    assert got == [want for _, want in cases]


def test_encoding_writes_explicit_nulls_and_never_nan(spark):
    df = spark.createDataFrame([(float("nan"), None, float("inf"), 1.0)],
                               "a double, b double, c double, d double")
    text = df.select(codec.encode_json(
        codec.nan_to_null(F.col("a")).alias("a"), F.col("b"),
        codec.nan_to_null(F.col("c")).alias("c"), F.col("d"))).first()[0]
    assert text == '{"a":null,"b":null,"c":null,"d":1.0}'


def test_epoch_millis_truncate_towards_negative_infinity(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 10, 1, 0, 0, 0, 999),), (dt.datetime(1969, 12, 31, 23, 59, 59, 999500),)],
        "t timestamp_ntz")
    got = [r[0] for r in df.select(to_epoch_millis(F.col("t"))).collect()]
    assert got == [1759276800000, -1]


def test_broken_numbers_are_left_out_and_stop_nothing(spark):
    from pyspark.sql import functions as F

    from taxiwave.functions import codec, money, timeconv

    # Payloads made up for this test: amounts and times that no trip can have.
    amounts = ["1e300", '"Infinity"', '"NaN"', '"5d"', '"2.5"', "3"]
    rows = [(('{"PULocationID": 1, "total_amount": %s, "tpep_pickup_datetime": 999999999999999999}' % a).encode(),)
            for a in amounts]
    found = codec.decode_rides(spark.createDataFrame(rows, "value binary"))
    assert [r.total_amount for r in found.collect()] == [1e300, None, None, None, 2.5, 3.0]
    total = found.agg(money.exact_sum(F.col("total_amount")).alias("total"), F.count("*").alias("trips"),
                      F.count(timeconv.from_epoch_millis(F.col("tpep_pickup_datetime"))).alias("timed")).first()
    assert (total.total, total.trips, total.timed) == (5.5, 6, 0)


def test_field_types_of_odd_objects(spark):
    # Made-up payloads: repeated and escaped keys, numbers in quotes, long numbers, and text that is no object.
    texts = [r'{"a": 1, "a": "1", "A": -0, "ab": 1.0, "a b": 1e2}', '{"n": null, "l": [1, "x"], "o": {"k": 1, "k": 2}, "t": true}',
             r'{"q": "say \"hi\" {", "~": "true", "big": ' + "9" * 45 + ', "huge": 1e999, "": "null"}', "{}", "[1]", '{"a": 1} x', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", codec.field_types(F.col("t")).alias("f")).orderBy("i").collect()
    got = [None if r.f is None else dict(r.f) for r in rows]
    assert got == [{"a": "string", "A": "integer", "ab": "decimal", "a b": "decimal"},
                   {"n": "null", "l": "array", "o": "object", "t": "boolean"},
                   {"q": "string", "~": "string", "big": "integer", "huge": "decimal", "": "string"}, {}, None, None, None]


def parses(df):
    """How often the plan of ``df`` parses JSON for a row."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")


def test_a_filter_on_the_event_time_does_not_parse_payloads_again(spark):
    records = spark.createDataFrame([("t", 0, 0, RIDE_OK)], "topic string, partition int, offset long, value string")
    keep = ("topic", "partition", "offset")
    for decode in (topics.ride_records, topics.green_records):
        timed = decode(records, keep=keep, distinct=False).select("decodable", F.unix_micros(F.col("event_ts").cast("timestamp")).alias("us"))
        assert parses(timed.where("decodable AND us >= 0 AND us < 2000000000000000").select("us")) == 1
    decoded = topics.ride_records(records, keep=keep, distinct=False)
    assert decoded.where("event_ts > '2024-01-01'").count() == 1


def test_field_types_parse_a_payload_once_for_its_fields(spark):
    records = spark.createDataFrame([(RIDE_OK,)], "value string")
    # Once for the fields, and once to see that the text is one whole object.
    assert parses(records.select(codec.field_types(F.col("value")).alias("types"))) == 2
