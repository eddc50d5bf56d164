"""Copies of the store for others, waves of comments, repairs, and choosing texts and models."""

import datetime as dt
import hashlib
import hmac
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import duck_connection, spark_rows
from conftest import data_dir
from threadpulse import schemas
from threadpulse.functions.text import render_stop_words
from threadpulse.functions.pseudonyms import Pseudonyms
from threadpulse.operators import analytics, promotion, serving, training
from threadpulse.plans import dashboard, modeling, topics
from threadpulse.sources import search_engine
from threadpulse.sources.files import read_table
from threadpulse.sources.marks import current_state
from threadpulse.sources.store import append_documents, read_documents


def store_rows(spark, *rows):
    """Store rows made up for a test from some of their fields."""
    names = schemas.SERVING_COLUMNS
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schemas.SERVING).select(*names)


def test_waves_end_after_a_pause_and_may_cross_slots(spark):
    start = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)

    def comment(minutes, polarity="negative", user="u", post="p"):
        return dict(document_id=str(minutes), parent_document_id=post, user_id=user, polarity=polarity,
                    document_time=start + dt.timedelta(minutes=minutes))

    rows = [comment(m, user=f"u{m % 2}") for m in (0, 60, 120, 121, 181)]  # pauses of exactly an hour
    rows += [rows[0], comment(30, "positive"), comment(-1, "positive"), comment(59, None), comment(182, "positive")]
    rows += [comment(m, user=None) for m in (242, 243, 244, 245)]  # too few, after more than an hour
    rows += [comment(m, user=None, post="q") for m in range(5)]
    found = {r["parent_document_id"]: r for r in analytics.negative_waves(store_rows(spark, *rows)).collect()}
    assert {p: (r["negative"], r["comments"], r["people"]) for p, r in found.items()} == {"p": (5, 7, 2), "q": (5, 5, 0)}
    length = found["p"]["wave_end"] - found["p"]["wave_start"]
    assert length == dt.timedelta(minutes=181)
    assert analytics.negative_waves(store_rows(spark)).count() == 0


def test_pseudonyms_are_keyed_digests_that_plans_do_not_show(spark):
    for secret in ("short", "long " * 30):
        ids = spark.createDataFrame([("1",), ("è 2",), ("",), (None,)], "id string")
        named = ids.select("id", Pseudonyms(spark, secret).of(F.col("id")).alias("name"))
        want = {i: i if i is None else hmac.new(secret.encode(), i.encode(), hashlib.sha256).hexdigest() for i, in ids.collect()}
        assert dict(named.collect()) == want
        plan = named._jdf.queryExecution().toString().lower()
        assert "36" * 20 not in plan and secret.encode().hex() not in plan and secret not in plan


def test_copies_hold_no_links_or_people(spark, odd):
    texts = {"@mario_1 ciao": "[person] ciao", "a@b.it @ c": "a[person].it @ c", "HTTP://x.it/@y?z dopo": "[link] dopo",
             "vedi https://a.b\nfine @Zoë!": "vedi [link]\nfine [person]!", "": "", None: None}
    rows = store_rows(spark, *[dict(document_text=t, username="n") for t in texts])
    assert [r["document_text"] for r in serving.pseudonymous(rows, "s").collect()] == list(texts.values())

    store, copy = dashboard.store(spark, odd), dashboard.pseudonymize_store(spark, odd, "a secret")
    unchanged = ["document_type", "document_time", "polarity", "document_date"]
    assert spark_rows(copy.select(unchanged)) == spark_rows(store.select(unchanged))
    assert copy.where("username is not null").count() == 0
    for name in ("user_id", "parent_document_id"):
        sizes = [Counter(r["count"] for r in df.where(f"{name} is not null").groupBy(name).count().collect()) for df in (store, copy)]
        assert sizes[0] == sizes[1]


def test_search_documents_hold_the_fields_that_are_set(spark, odd):
    def expected(row):
        fields = {k: v for k, v in row.asDict().items() if k != "document_date" and v is not None}
        if "micros" in fields:
            time = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=fields.pop("micros"))
            fields["document_time"] = time.isoformat(timespec="milliseconds") + "Z"
        return json.dumps(fields, sort_keys=True)

    store = dashboard.store(spark, odd).unionByName(store_rows(
        spark, {}, dict(document_text="riga\n\"due\" 🙂", document_time=dt.datetime(2024, 2, 14, 18, 30, 0, 999999))))
    want = Counter(map(expected, store.withColumn("micros", F.unix_micros("document_time")).drop("document_time").collect()))
    found = search_engine.search_documents(store)
    assert Counter(json.dumps(json.loads(r["document"]), sort_keys=True) for r in found.collect()) == want


def test_documents_are_handed_over_in_bulk(spark, tmp_path):
    documents = spark.createDataFrame([(json.dumps({"n": n}),) for n in range(100)], "document string").repartition(3)
    folder = str(tmp_path)

    def send(method, url, content_type, body):
        name = hashlib.sha256(body).hexdigest()
        with open(f"{folder}/{method}-{name}", "wb") as out:
            out.write(url.encode() + b"\n" + body)
        return b'{"errors": false}'

    search_engine.load_documents(documents, "http://search:9200", "posts", send)
    settings = next(tmp_path.glob("PUT-*")).read_text().split("\n", 1)
    assert settings[0].endswith("/posts")
    fields = json.loads(settings[1])["mappings"]["properties"]
    assert fields["document_time"]["type"] == "date" and fields["polarity"]["type"] == "keyword"
    lines = [line for part in tmp_path.glob("POST-*") for line in part.read_text().splitlines()[1:]]
    assert set(lines[::2]) == {'{"create":{}}'} and sorted(json.loads(x)["n"] for x in lines[1::2]) == list(range(100))
    assert [len(b) for b in search_engine.bulk_bodies(["x" * 10, "y" * 10, "z" * 90], 60)] == [50, 105]

    def refuse(method, url, content_type, body):
        return b'{"errors": true, "items": [{"create": {"error": "made up"}}]}'

    with pytest.raises(Exception, match="refused"):
        search_engine.load_documents(documents, "http://search:9200", "posts", refuse)


def test_repair_restores_each_row_as_often_as_the_topic_yields_it(spark, tmp_path, odd):
    records = read_table(spark, odd, "scored_messages")
    due = serving.scored_to_store(records).select(*schemas.SERVING_COLUMNS)
    old = dashboard.store(spark, odd)
    part = F.pmod(F.col("offset"), F.lit(4))
    damaged = [records.where(part != 1), records.where(part == 2)]
    store = str(tmp_path / "store")
    append_documents(old, store)
    for some in damaged:
        append_documents(serving.scored_to_store(some), store)
    before, wanted, kept = (Counter(map(tuple, df.collect())) for df in (read_documents(spark, store), due, old))
    want = Counter({row: wanted.get(row, n) for row, n in (before | wanted).items()})
    added, removed = Counter(), Counter()
    for row in want:
        added[row[-1]] += max(want[row] - before[row], 0)
        removed[row[-1]] += max(before[row] - want[row], 0)
    changes = topics.repair_store(records, store).collect()
    assert {r["document_date"]: (r["added"], r["removed"]) for r in changes} == {
        day: (added[day], removed[day]) for day in added if added[day] or removed[day]}
    assert sum(added.values()) and sum(removed.values()) and kept
    assert Counter(map(tuple, read_documents(spark, store).collect())) == want
    parts = current_state(spark, store).parts
    assert topics.repair_store(records, store).count() == 0 and current_state(spark, store).parts == parts


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_texts_to_label_are_the_least_certain_ones(spark, tables):
    path = data_dir(tables)
    found = {r["document_text"]: r for r in topics.select_texts_to_label(spark, path).collect()}
    rows = duck_connection(path).execute(render_stop_words(topics.SELECT_TEXTS_TO_LABEL_SQL)).fetchall()
    assert len(found) == len(rows) > 0
    edge = max(abs(p - 0.5) for _, p, _ in rows)
    for text, probability, records in rows:
        if edge - abs(probability - 0.5) > 1e-9:  # equal distances at the edge may fall either way
            assert found[text]["probability"] == pytest.approx(probability, abs=1e-9) and found[text]["records"] == records
    assert max(abs(r["probability"] - 0.5) for r in found.values()) == pytest.approx(edge, abs=1e-9)


def test_a_better_model_comes_into_use_and_a_worse_one_does_not(spark, tmp_path, sf001):
    rows = training.training_rows(modeling.labeled(spark, sf001))
    fixed = topics.fixed_model(spark, sf001)
    # A model in use that is always wrong about the texts, made up for the test, and one that is never wrong.
    always = {"right": F.col("positive"), "wrong": 1 - F.col("positive")}

    class Known:
        def __init__(self, answer):
            self.answer = answer

        def score(self, df, text_col):
            return df.withColumn("polarity", always[self.answer].cast("double"))

    kept = promotion.promote_if_better(rows, f"{tmp_path}/kept", Known("right")).first()
    assert not kept["promoted"] and kept["current_correct"] == kept["test_rows"] > 0
    assert kept["training_rows"] + kept["test_rows"] == rows.count()
    assert promotion.model_in_use(spark, f"{tmp_path}/kept", fixed) is fixed
    new = promotion.promote_if_better(rows, f"{tmp_path}/new", Known("wrong")).first()
    assert new["promoted"] and new["current_correct"] == 0
    model = promotion.model_in_use(spark, f"{tmp_path}/new", fixed)
    again = promotion.promote_if_better(rows, f"{tmp_path}/new", fixed).first()
    assert again["current_correct"] == new["retrained_correct"] and not again["promoted"]
    assert isinstance(model, training.PipelineScorer)
    assert tuple(promotion.promote_if_better(rows.where("false"), f"{tmp_path}/none", fixed).first()) == (0, 0, 0, 0, False)
