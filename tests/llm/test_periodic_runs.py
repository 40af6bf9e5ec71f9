import random

import pytest

from dwellkit.llm.jobs import periodic_run_digests
from dwellkit.llm.periodic_runs import find_runs, periodic_runs

SCHEMA = "doc_id long, text string, runs string, collapsed string"


def runs_word_by_word(words):
    """Every run by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(24, 3 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_the_plain_search(seed):
    choose = random.Random(seed)
    for _ in range(120):
        documents = []
        for _ in range(choose.randint(1, 5)):
            words = [b"%d" % choose.randrange(choose.choice([1, 2, 3, 6])) for _ in range(choose.choice([0, 1, 24, 60, 150]))]
            if len(words) > 50:
                at, period = choose.randrange(20), choose.randint(1, 12)
                for k in range(at, min(len(words), at + period * choose.randint(2, 9))):
                    words[k] = words[at + (k - at) % period]
            documents.append(words)
        assert [list(map(tuple, r.tolist())) for r in find_runs(documents)] == [runs_word_by_word(d) for d in documents]


def test_long_texts_are_searched_in_parts(monkeypatch):
    monkeypatch.setattr("dwellkit.llm.periodic_runs.QUERIES", 50)
    words = [b"a", b"b"] * 200 + [b"%d" % k for k in range(300)] + [b"x"] * 100
    assert find_runs([words, words])[1].tolist() == [[0, 400, 2], [700, 100, 1]]


def test_collapsed_text_and_odd_rows(spark):
    repeated = "Intro " + "buy now and save " * 8 + "end"
    rows = [(1, repeated, "x", None), (1, repeated, "x", None), (2, None, "", ""), (3, " \t\n", "", ""), (None, "a  b", "", "")]
    found = {r["doc_id"]: r for r in periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1]["collapsed"] == "Intro buy now and save end"
    assert [tuple(r) for r in found[1]["runs"]] == [(1, 32, 4)]
    assert [(found[k]["n_words"], found[k]["runs"], found[k]["collapsed"]) for k in (2, 3, None)] == [(0, [], ""), (0, [], ""), (2, [], "a b")]
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_strongest_run_by_exact_ratio(spark):
    texts = ["a b c d e f g h " * 3 + "| " + "x y " * 12, "x y " * 12 + "| " + "u v " * 12, "no run at all", None]
    docs = spark.createDataFrame([(k, t, "", "") for k, t in enumerate(texts)], SCHEMA)
    found = [tuple(r)[:6] for r in periodic_run_digests(docs).orderBy("doc_id").collect()]
    assert found == [(0, 2, 25, 24, 2, 12000), (1, 2, 0, 24, 2, 12000), (2, 0, None, None, None, None), (3, 0, None, None, None, None)]
