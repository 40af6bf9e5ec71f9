"""Empty tables, repeated rows, clashing names and missing labels (all texts are made up)."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellkit.llm.near_duplicates import drop_near_duplicates
from dwellkit.llm.packing import pack_documents
from dwellkit.llm.quality_model import score_quality
from dwellkit.llm.quality_rules import apply_quality_rules
from dwellkit.llm.toxicity import ToxicityConfig, drop_toxic_documents, labelled_sample, score_toxicity, train_toxicity
from dwellkit.llm.url_filter import UrlRule, judge_urls
from test_corpus_operators import documents, prose

LABELS = "doc_id long, quality int, toxic int"


def test_near_duplicates_with_clashing_names(spark):
    rng = random.Random(1)
    text = prose(rng, 60)
    rows = [(1, text, "a", 5), (1, text, "a", 5), (2, text + " more", "b", 6), (3, prose(rng, 60), "c", 7), (None, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id int, text string, _near_id string, _near_hash int")
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[3], rows[4]], key=str)


@pytest.mark.parametrize("operator", [apply_quality_rules, pack_documents])
def test_repeated_and_missing_documents(spark, operator):
    rng = random.Random(2)
    text = prose(rng, 40)
    docs = spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id long, text string")
    rows = operator(docs).orderBy("doc_id").drop("sequence_id", "offset").collect()
    assert len(rows) == 3 and rows[0] == rows[1]
    assert operator(docs.limit(0)).count() == 0


def test_quality_with_odd_labels(spark):
    rng = random.Random(3)
    good, bad = [prose(rng, 60) for _ in range(20)], ["$$ | 99 " * rng.randrange(5, 30) for _ in range(20)]
    docs = documents(spark, [*good, *bad, good[0]])
    known = [(k, int(k < 20), 0) for k in range(40)]
    once = spark.createDataFrame(known, LABELS)
    both = spark.createDataFrame([*known, (0, 0, 0), (None, 1, 0), (1, None, 0), (999, 1, 0)], LABELS)
    plain, odd = (score_quality(docs, t, F.lit(True)).orderBy("doc_id").collect() for t in (once, both))
    assert [r.score for r in odd] == pytest.approx([r.score for r in plain])
    assert plain[0].score == plain[40].score > 0.7 > plain[30].score
    assert score_quality(docs.limit(0), once, F.lit(True)).count() == 0


def test_toxicity_without_labels_or_documents(spark):
    docs = documents(spark, ["some text", "some text", None])
    config = ToxicityConfig(steps=5)
    none = spark.createDataFrame([], LABELS)
    model = train_toxicity(*labelled_sample(docs, none, "toxic", F.lit(True), 10, 1000), config)
    rows = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [r.predicted for r in rows] == [0, 0, 0] and rows[0].score == rows[1].score
    assert drop_toxic_documents(docs, model).count() == 3
    assert score_toxicity(docs.limit(0), model).count() == 0 == drop_toxic_documents(docs.limit(0), model).count()
    all_toxic = train_toxicity([b"some text"], np.array([1]), config)
    assert {r.predicted for r in score_toxicity(docs, all_toxic).collect()} == {1}


def test_urls_repeated_even_and_missing(spark):
    link = '<a href="http://even.net/">x</a>'
    pages = [(1, "http://even.net/ok/", None), (2, "http://even.net/x", None), (3, "http://next.com/", link), (3, "http://next.com/", link)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = [UrlRule("block", "even.net"), UrlRule("allow", "even.net", "/ok/")]
    rows = judge_urls(table, rules).orderBy("page_id").collect()
    assert [(r.page_id, r.verdict, r.trust, r.distrust) for r in rows] == [
        (1, "allow", 0, 0), (2, "block", 0, 0), (3, "allow", 0, 0), (3, "allow", 0, 0)]
    assert judge_urls(table.limit(0), rules).count() == 0
