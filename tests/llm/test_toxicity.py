"""Toxicity on held-out documents and on odd input."""

from pyspark.sql import functions as F

from earshot.llm import toxicity
from earshot.llm.queries import score_toxicity


def test_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = score_toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").collect()
    toxic = [row.predicted for row in rows if row.toxic == 1]
    assert sum(row.predicted == row.toxic for row in rows) >= 0.95 * len(rows)
    # About one label in eight stands on a document without any toxic word.
    assert sum(toxic) >= 0.75 * len(toxic)


def test_odd_texts_and_labels(spark):
    # Made-up texts; "grumbleface" stands for an insult.
    ordinary = [(i, f"The weather on day {i} was mild and people went for a walk by the river.", 0) for i in range(60)]
    toxic = [(100 + i, f"The weather on day {i} was mild and a grumbleface went for a walk by the river.", 1) for i in range(20)]
    rows = [*ordinary, *toxic, (200, None, 1), (201, "", 0), (202, "No label here.", None), *toxic[:3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs)
    more = spark.createDataFrame([(1, "A grumbleface by the river."), (2, "A walk by the river."), (3, None), (4, ""),
                                  (5, "A walk by the river. " * 50_000)], "doc_id long, text string").withColumn("score", F.lit("old"))
    scores = {row.doc_id: row.score for row in toxicity.score(more, model).collect()}
    assert scores[1] >= toxicity.TOXIC and all(scores[i] < toxicity.TOXIC for i in range(2, 6))


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    texts = spark.createDataFrame([(1, "any text")], "doc_id long, text string")
    assert toxicity.score(none, toxicity.fit(none)).count() == 0
    assert toxicity.score(texts, toxicity.fit(none)).first().score == 0.0
