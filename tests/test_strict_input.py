"""Input that looks right at first sight only; all of it is made up."""

import os

import pytest
from pyspark.sql import functions as F

from storylens.functions import binary, json
from storylens.functions.text import is_blank
from storylens.plans import annotate, batch, stream


@pytest.mark.parametrize("text,whole", [
    ('{"id":1}', True), (' {"id":1}\n', True), ('{"id":1}{"id":2}', False), ('{"id":1} trailing', False), ('{"id":1},{"id":2}', False),
    ('{"id":1}] [{}', False), ("", False), (None, False), ('{"id":', False)])
def test_json_text_holds_one_value(spark, text, whole):
    df = spark.createDataFrame([(text,)], "t string").select("t", json.parse(F.col("t")).alias("v"))
    assert df.select(json.is_object_text(F.col("t"), F.col("v"))).first()[0] is whole


def test_patterns_end_with_the_text(spark):
    df = spark.createDataFrame([(b"1234567\n",)], "b binary")
    assert df.select(binary.count_from_bytes(F.col("b"))).first()[0] == int.from_bytes(b"1234567\n", "big")
    assert df.select(binary.double_from_bytes(F.col("b"))).first()[0] is None
    assert spark.createDataFrame([("  \x85",)], "t string").select(is_blank(F.col("t"))).first()[0] is False


def test_topic_dump_may_be_a_folder(spark, data_dir, scratch):
    one = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{one}/event_messages.parquet").repartition(3).write.parquet(f"{scratch}/event_messages.parquet")
    rows = [sorted(map(str, stream.running_daily_metrics(spark, root).collect())) for root in (one, scratch)]
    assert rows[0] and rows[0] == rows[1]


def test_stance_training_after_an_observed_job(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    assert batch.classify_sentiment(spark, root).count()
    assert annotate.train_stance_classifier(spark, root).count()
