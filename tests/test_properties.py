"""Property checks of label casting and time parsing against plain-Python statements of the rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import bruteforce as bf
from threadpulse.functions.labels import cast_label
from threadpulse.functions.times import format_utc_seconds, parse_lenient_time


def python_label(text):
    if text is None:
        return None
    m = re.fullmatch(r"([+-]?\d+)(\.\d*)?", text.strip(" \t\n\r\f\v"))
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2 ** 31) <= value < 2 ** 31 else None


label_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{1,3}(\.[0-9]{0,3})?[ \t]{0,2}\Z"),
    st.text(alphabet="0123456789.+-eyes \t", max_size=6),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(label_text, min_size=1, max_size=60))
def test_cast_label_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["v"] for r in df.select(cast_label(F.col("s")).alias("v")).collect()]
    assert got == [python_label(t) for t in texts]


stamps = st.builds(
    lambda d, frac, sep, off: (d, frac, sep, off),
    st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)),
    st.sampled_from(["", ".5", ".123", ".123456"]),
    st.sampled_from([" ", "T"]),
    st.sampled_from(["", "Z", "+02:00", "-05:30", "+00:00"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(stamps, min_size=1, max_size=60))
def test_lenient_time_matches_rule(spark, parts):
    texts = [d.strftime("%Y-%m-%d") + sep + d.strftime("%H:%M:%S") + frac + off for d, frac, sep, off in parts]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    t = parse_lenient_time(F.col("s"))
    got = [(r["u"], r["f"]) for r in df.select(F.unix_micros(t).alias("u"), format_utc_seconds(t).alias("f")).collect()]
    want = []
    for text in texts:
        parsed = bf.lenient_time(text)
        want.append((int(parsed.timestamp()) * 1_000_000 + parsed.microsecond, bf.utc_text(parsed)))
    assert got == want


token_text = st.text(alphabet="abcXYZ019_ àèéìòùÀÈÉçÇ'.,!?#@-😀\n", max_size=40)


@settings(max_examples=5, deadline=None)
@given(st.lists(token_text, min_size=1, max_size=60))
def test_tokenizers_match_rule(spark, texts):
    import regex

    from threadpulse.functions.text import index_terms, model_tokens, stop_words

    stops = set(stop_words())
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(model_tokens(F.col("s")).alias("m"), index_terms(F.col("s")).alias("i")).collect()
    assert [r["m"] for r in rows] == [re.findall(r"[a-z0-9_]+", t.lower()) for t in texts]
    assert [r["i"] for r in rows] == [[w for w in regex.findall(r"\p{L}+", t.lower()) if w not in stops] for t in texts]
