import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dwellkit.llm.token_counts import count_tokens
from dwellkit.llm.vocabulary import text_encoder, vocabulary_digest, vocabulary_path

SCHEMA = "doc_id long, text string, digest string"
#: Made-up texts with everything that splits words or has an id of its own.
PIECES = [" ", "  ", "\n", "\t", " ", "a", "B", "é", "ß", "א", "中", "7", "²", "'s", "'", "!", " the", "<|endoftext|>", "<|end", "\U0001f600"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))


def test_ids_equal_the_library(tokenizer):
    encode, random_texts = text_encoder(vocabulary_path("byte_bpe_50k.json")), random.Random(5)
    texts = ["".join(random_texts.choices(PIECES, k=random_texts.randrange(15))) for _ in range(5000)]
    assert [encode(t).tolist() for t in texts] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("text", [" " * 1_200_000, "\n" * 1_200_000, "a" * 1_200_000, "x" + " " * 1_200_000 + "y"])
def test_very_long_runs_of_one_character(tokenizer, text):
    assert text_encoder(vocabulary_path("byte_bpe_50k.json"))(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("vocabulary, text, size", [("word_bpe_49k.json", "Hello  World", 2), ("piece_bpe_32k.model", "Hello", 1)])
def test_other_vocabularies(vocabulary, text, size):
    assert len(text_encoder(vocabulary_path(vocabulary))(text)) == size


def test_counts_of_odd_rows(spark, scratch, tokenizer):
    rows = [(1, "Un café, s'il vous plaît.", "x"), (1, "another text of the same id", "x"), (2, None, "x"), (3, "", None),
            (None, "no id", "x"), (4, "twice", "x"), (4, "twice", "x")]
    found = count_tokens(spark.createDataFrame(rows, SCHEMA), scratch + "/cache").collect()
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert count_tokens(spark.createDataFrame([], SCHEMA), scratch + "/cache").count() == 0


def test_only_missing_texts_are_encoded_and_stored(spark, scratch):
    cache = scratch + "/cache"
    table = f"{cache}/tokenizer={vocabulary_digest(vocabulary_path('byte_bpe_50k.json'))}"
    docs = spark.createDataFrame([(k, f"text {k % 3}", "") for k in range(9)], SCHEMA)
    count_tokens(docs, cache)
    assert spark.read.parquet(table).count() == 3
    # A stored count is used as it is: made-up values show that nothing is encoded again.
    made_up = spark.read.parquet(table).select("digest", F.lit(77).cast("long").alias("n_tokens"))
    made_up.write.parquet(scratch + "/made_up/" + os.path.basename(table))
    more = docs.union(spark.createDataFrame([(9, "new", "")], SCHEMA))
    counts = {r["doc_id"]: r["n_tokens"] for r in count_tokens(more, scratch + "/made_up").collect()}
    assert counts == {k: 77 for k in range(9)} | {9: 1}
    assert spark.read.parquet(scratch + "/made_up/" + os.path.basename(table)).count() == 4


def test_many_missing_texts_and_a_common_one(spark, scratch, monkeypatch):
    monkeypatch.setattr("dwellkit.llm.token_counts.BROADCAST_DIGESTS", 10)
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(
        F.concat(F.lit("n "), F.col("id"))).alias("text"))
    assert count_tokens(docs, scratch + "/cache").where("n_tokens > 0").select("doc_id").distinct().count() == 3000
