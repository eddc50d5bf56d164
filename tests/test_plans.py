"""Physical plan properties that matter on large inputs."""

from pyspark.sql import functions as F

from conftest import data_dir
from threadpulse import schemas
from threadpulse.operators import messages
from threadpulse.plans import dashboard, topics
from threadpulse.sources.files import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_without_python_and_sends_no_text_with_the_tokens(spark):
    path = data_dir("sf0.01")
    scored = topics.scored_documents(read_table(spark, path, "raw_messages"), topics.fixed_model(spark, path))
    text = plan(scored)
    assert "EvalPython" not in text and "InArrow" not in text and "InPandas" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    tokens = scored._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [_text")[1]
    assert "Project [_text" in tokens


def test_message_is_parsed_once_even_when_filtered(spark):
    path = data_dir("sf0.01")
    decoded = messages.decode_documents(read_table(spark, path, "raw_messages"), schemas.SCORER_FIELDS)
    filtered = decoded.where(F.col("document_text").isNotNull() & (F.col("document_type") == "comment"))
    # One parse decodes the fields, the other only looks for the object's end.
    assert plan(filtered).count("from_json(ArrayType") == plan(filtered).count("from_json(StructField(v,StructType()") == 1
    assert plan(filtered).count("from_json(") == 2


def test_scoring_reads_and_parses_each_record_once(spark, monkeypatch):
    path, written = data_dir("sf0.01"), []
    monkeypatch.setattr(topics, "written", lambda df, name: written.append(plan(df)) or df.sparkSession.createDataFrame([], df.schema))
    text = plan(topics.scored_documents(read_table(spark, path, "raw_messages"), topics.fixed_model(spark, path)))
    assert "from_json(" not in text and "raw_messages" not in text
    assert [w.count("from_json(ArrayType") for w in written] == [w.count("FileScan") for w in written] == [1]


def test_time_range_filter_reaches_the_scan(spark):
    text = plan(dashboard.filter_time_range(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(document_time)" in text or "GreaterThanOrEqual(document_time" in text


def test_breakdown_reads_only_the_polarity_column(spark):
    text = plan(dashboard.polarity_breakdown(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<polarity:string>" in text


def test_hot_post_is_pre_aggregated_before_the_shuffle(spark):
    text = plan(dashboard.polarity_by_post(spark, data_dir("sf0.01")))
    assert "partial_count" in text


def test_top_terms_uses_a_distributed_top_k(spark):
    text = plan(dashboard.top_terms(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in text
