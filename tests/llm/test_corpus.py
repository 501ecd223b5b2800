"""The stages of the training corpus on repeated rows and null ids; the texts are made up for the test."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm.tables import table


def test_rows_that_share_an_id_or_have_none_stay_documents_of_their_own(spark, sf01, scratch):
    docs = table(spark, sf01, "documents").select("doc_id", "text", "lang", "source").where("doc_id < 300")
    text = lambda name: " ".join(f"{name} {word} {n}" for n, word in enumerate("the garden was green and we went home".split()))
    odd = [(-1, text("same"))] * 4 + [(-2, text(f"other{n}")) for n in range(3)] + [(None, text("lost")), (None, text("found"))]
    docs = docs.unionByName(spark.createDataFrame([(*row, "en", "made up") for row in odd], docs.schema))
    own = {"row_id": "r", "toxicity": "t", "language": "l", "epoch": "e", "domain": "d", "tokens": "n"}
    docs = docs.withColumns({name: F.lit(value) for name, value in own.items()})
    left = {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, sf01).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        assert docs.select(*own).distinct().collect() == [tuple(own.values())]
        left[name] = Counter((r["doc_id"], r["text"]) for r in docs.where("source = 'made up'").collect())
    assert left["language identification"] == Counter(odd)
    assert left["near copies"] == Counter(set(odd))
    # A source is read twice at most.
    assert left["source mixture"].keys() == set(odd) and max(left["source mixture"].values()) <= 2
    tokens = corpus_pipeline.STAGES[4][1](spark, docs, sf01)
    assert tokens.count() == docs.count() and tokens.where("NOT exact OR n_tokens IS NULL").count() == 0


def test_no_documents(spark, sf01, scratch):
    docs = table(spark, sf01, "documents").limit(0)
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf01).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        assert docs.count() == 0
