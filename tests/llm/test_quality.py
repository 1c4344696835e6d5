import random

import numpy as np
from pyspark.sql import functions as F

from transitkit.llm import quality
from transitkit.llm.labelled import training_sample


def rated(n, seed=2):
    """Invented texts whose share of shouting falls with their grade, 0 to 3."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = i % 4
        rows.append((i, " ".join(rng.choice(["BUY!!", "NOW!!"]) if rng.random() < 0.45 - 0.15 * g else rng.choice(["river", "stone", "walks", "under"])
                                 for _ in range(120)), g))
    return rows


def test_four_grades_are_told_apart_on_held_out_texts(spark):
    rows = spark.createDataFrame(rated(800), "doc_id bigint, text string, rating int")
    model = quality.fit(training_sample(rows, rows, "rating", 300))
    assert (np.diff(model.cuts) > 0).all() and model.grades == [0, 1, 2, 3]
    got = quality.grade_documents(rows, model).where("held_out").join(rows, "doc_id")
    assert got.select(F.corr("expected_grade", "rating")).first()[0] > 0.9
    assert all(r.tails == sorted(r.tails, reverse=True) for r in got.collect())


def test_odd_rows(spark):
    rows = [(1, None, None), (None, "text", 1), (3, "", 0), (3, "", 0), (4, "x " * 100_000, 1), (5, "a b", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int").withColumn("score", F.lit("clash"))
    model = quality.fit(training_sample(docs, docs, "quality", 10))
    got = quality.grade_documents(docs, model).collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    none = quality.fit(training_sample(docs.limit(0), docs.limit(0), "quality", 10))
    assert quality.grade_documents(docs.limit(0), none).count() == 0
    assert quality.grade_documents(docs, none).count() == 6
