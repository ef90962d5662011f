"""Stages of the corpus pipeline, on rows made up for the test."""

import random

import corpus_pipeline


def test_one_row_of_every_group_of_near_copies_stays(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(rng.choices([f"w{i}" for i in range(300)], k=60)) for _ in range(4))
    rows = [(7, a), (7, a), (3, a), (3, a), (None, a), (None, b), (None, c), (None, c), (5, d), (5, b + " " + c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    key = lambda r: (r[1], r[0] or 0)
    assert sorted(map(tuple, left), key=key) == sorted([(3, a), (None, b), (None, c), (5, d), (5, b + " " + c)], key=key)
