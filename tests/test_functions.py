"""Edge cases of the column expressions, on small rows built here.

All texts, times and messages below are made up for these tests, broken ones on purpose.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from threadpulse.functions import envelopes
from threadpulse.functions.labels import cast_label, name_polarity
from threadpulse.functions.text import index_terms, model_terms, model_tokens, stop_words
from threadpulse.functions.times import format_utc_seconds, parse_lenient_time, parse_strict_time, utc_date, utc_hour


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_stop_words_match_spark_ml(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert list(stop_words("italian")) == StopWordsRemover.loadDefaultStopWords("italian")
    assert len(stop_words("italian")) == 279


@pytest.mark.parametrize(
    "text, model, index",
    [
        ("Perché la città è più bella?", ["perch", "citt", "pi", "bella"], ["città", "bella"]),
        ("Non mi piace", ["piace"], ["piace"]),
        ("Mi piace", ["piace"], ["piace"]),
        ("però sarà così", ["sar", "cos"], ["però", "così"]),
        ("L'amico dell'anno_2022 #top @ugo", ["amico", "anno_2022", "top", "ugo"], ["amico", "anno", "top", "ugo"]),
        ("http://a.it/x1", ["http", "it", "x1"], ["http", "it", "x"]),
        ("😀!!!", [], []),
        ("", [], []),
        ("CIAO Ciao ciao", ["ciao", "ciao", "ciao"], ["ciao", "ciao", "ciao"]),
    ],
)
def test_tokenizers(spark, text, model, index):
    row = one_col(spark, [text]).select(model_terms(F.col("s")).alias("m"), index_terms(F.col("s")).alias("i")).first()
    assert row["m"] == model
    assert row["i"] == index


def test_tokens_of_null_text_are_null(spark):
    row = one_col(spark, [None]).select(model_tokens(F.col("s")).alias("t")).first()
    assert row["t"] is None


@pytest.mark.parametrize(
    "label, expected",
    [("1", 1), (" 1", 1), ("1.0", 1), ("1.9", 1), ("0.0", 0), ("2", 2), ("-1", -1), ("+1", 1), ("1.", 1),
     ("yes", None), ("1e0", None), (".5", None), ("", None), (None, None), ("\t0\n", 0)],
)
def test_cast_label(spark, label, expected):
    assert one_col(spark, [label]).select(cast_label(F.col("s")).alias("v")).first()["v"] == expected


@pytest.mark.parametrize(
    "value, expected",
    [("1.0", "positive"), ("0.0", "negative"), ("0.9", "negative"), ("2.0", "2"), ("1", "positive"),
     ("-0.5", "negative"), ("abc", None), (None, None), ("-3", "-3")],
)
def test_name_polarity(spark, value, expected):
    assert one_col(spark, [value]).select(name_polarity(F.col("s")).alias("p")).first()["p"] == expected


UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10, tzinfo=UTC)),
        ("2024-01-01T10:00:00", dt.datetime(2024, 1, 1, 10, tzinfo=UTC)),
        ("2024-01-01 10:00:00.5", dt.datetime(2024, 1, 1, 10, 0, 0, 500000, tzinfo=UTC)),
        ("2024-01-01 10:00:00.123456Z", dt.datetime(2024, 1, 1, 10, 0, 0, 123456, tzinfo=UTC)),
        ("2024-01-01 10:00:00+02:00", dt.datetime(2024, 1, 1, 8, tzinfo=UTC)),
        ("2024-01-01 00:30:00-01:00", dt.datetime(2024, 1, 1, 1, 30, tzinfo=UTC)),
        ("2024-02-30 10:00:00", None),
        ("2024-01-01 25:00:00", None),
        ("01/01/2024 10:00", None),
        ("2024-01-01", None),
        ("2024-01-01 10:00:00.1234567", None),
        ("", None),
        (None, None),
    ],
)
def test_lenient_time(spark, text, expected):
    got = one_col(spark, [text]).select(F.unix_micros(parse_lenient_time(F.col("s"))).alias("u")).first()["u"]
    want = None if expected is None else int(expected.timestamp() * 1_000_000)
    assert got == want


@pytest.mark.parametrize(
    "text, ok",
    [("2024-01-01 10:00:00", True), ("2024-01-01T10:00:00", False), ("2024-01-01 10:00:00.5", False),
     ("2024-01-01 10:00:00+00:00", False), ("2024-02-30 10:00:00", False), (None, False), ("2024-1-01 10:00:00", False)],
)
def test_strict_time(spark, text, ok):
    got = one_col(spark, [text]).select(parse_strict_time(F.col("s")).alias("t")).first()["t"]
    assert (got is not None) == ok


def test_utc_buckets_do_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = one_col(spark, ["2024-03-31 23:59:59.75"]).select(
            utc_hour(parse_lenient_time(F.col("s"))).alias("h"),
            utc_date(parse_lenient_time(F.col("s"))).alias("d"),
            format_utc_seconds(parse_lenient_time(F.col("s"))).alias("f"),
        ).select(F.unix_seconds("h").alias("h"), "d", "f").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["h"] == int(dt.datetime(2024, 3, 31, 23, tzinfo=UTC).timestamp())
    assert row["d"] == dt.date(2024, 3, 31)
    assert row["f"] == "2024-03-31 23:59:59"


def test_format_before_epoch(spark):
    row = one_col(spark, ["1969-12-31 23:59:59.5"]).select(format_utc_seconds(parse_lenient_time(F.col("s"))).alias("f"))
    assert row.first()["f"] == "1969-12-31 23:59:59"


@pytest.mark.parametrize(
    "value",
    [b"{bad", b"{}", b'{"data":null}', b"", None, b"[1,2]", b'{"data":"abc"}', b'"s"', b"\xc3\x28"],
)
def test_undecodable_envelopes_give_null_data(spark, value):
    df = spark.createDataFrame([(value,)], "value binary")
    data = df.select(envelopes.decode_envelope(F.col("value")).alias("d")).first()["d"]
    assert data is None or all(v is None for v in data.asDict().values())


def test_envelope_numbers_become_text(spark):
    df = spark.createDataFrame([(b'{"data":{"document_id":12,"document_text":"caf\\u00e8","reactions":{"like":3}}}',)],
                               "value binary")
    d = df.select(envelopes.decode_envelope(F.col("value")).alias("d")).first()["d"]
    assert d["document_id"] == "12"
    assert d["document_text"] == "cafè"
    assert d["reactions"] == {"like": 3}


def test_drop_transport_keys_keeps_nested_and_nulls(spark):
    raw = '{"host":"h","port":1,"@timestamp":"t","@version":"1","data":{"host":"x","n":null},"k":null}'
    df = one_col(spark, [raw, "[1]", "{bad", None, "{}"])
    out = [r["v"] for r in df.select(envelopes.drop_top_level_keys(F.col("s")).alias("v")).collect()]
    assert json.loads(out[0]) == {"data": {"host": "x", "n": None}, "k": None}
    assert out[1] is None and out[2] is None and out[3] is None
    assert json.loads(out[4]) == {}


def test_is_json_object(spark):
    df = one_col(spark, [' {"a":1}', "[1]", "{bad", "", None, "{}"])
    got = [r["o"] for r in df.select(envelopes.is_json_object(F.col("s")).alias("o")).collect()]
    assert got == [True, False, False, False, False, True]


def test_encode_flat_leaves_out_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, None)], "x string, y string")
    got = [r["v"] for r in df.select(envelopes.encode_flat(F.col("x"), F.col("y")).alias("v")).collect()]
    assert [json.loads(v) for v in got] == [{"x": "a"}, {}]


def test_times_and_polarities_refuse_what_only_looks_right(spark):
    from threadpulse.functions.labels import name_polarity
    from threadpulse.functions.times import parse_lenient_time, parse_strict_time

    times = spark.createDataFrame([("2024-01-01 10:00:00\n",)], "t string")
    assert times.select(parse_lenient_time(times.t), parse_strict_time(times.t)).first() == (None, None)
    values = ["1d", "1e20", "1.0", "0", "-0.5", " 1 ", "2", "NaN", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").orderBy("i")
    names = [r[0] for r in rows.select(name_polarity(rows.v)).collect()]
    assert names == [None, "100000000000000000000", "positive", "negative", "negative", "positive", "2", None, None]


def test_malformed_envelopes_decode_to_null(spark):
    from threadpulse.functions.envelopes import decode_envelope

    good = '{"data": {"document_id": "1"}}'
    values = [good, good + " tail", good + good, good + "," + good, good.replace('"', "'"), good[:-1],
              "[" + good + "]", "", None]
    rows = spark.createDataFrame([(i, None if v is None else v.encode()) for i, v in enumerate(values)], "i int, v binary").orderBy("i")
    ids = [r[0] for r in rows.select(decode_envelope(rows.v)["document_id"]).collect()]
    assert ids == ["1"] + [None] * 8
