"""The corpus pipeline on a few documents built here (made-up texts)."""

import random

import corpus_pipeline
from test_corpus_operators import prose


def test_stages_keep_clean_documents_and_catch_the_rest(spark, data_root):
    rng = random.Random(7)
    folder = f"{data_root}/sf0.01"
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    clean = [prose(rng, 200) for _ in range(8)]
    changed = clean[0].split()
    changed[50] = "changed"
    texts = [*clean, clean[1], " ".join(changed), f"{prose(rng, 50)} {item} {prose(rng, 50)}", None, ""]
    docs = spark.createDataFrame([(k, t, None, None, len(t or "")) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")

    def kept(stage):
        return {r.doc_id for r in dict(corpus_pipeline.STAGES)[stage](spark, docs, folder).collect()}

    everything = set(range(len(texts)))
    assert kept("near_duplicates") == everything - {8, 9}
    assert kept("decontamination") == everything - {10}
    assert kept("line_dedup") == everything - {8}
    assert kept("packing") == everything
