"""Token counts of documents, kept in a cache so that no text is encoded twice."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.llm.skew import join_spread
from dwellkit.llm.vocabulary import text_encoder, vocabulary_digest, vocabulary_path
from dwellkit.sources.storage import durable

#: Up to so many missing digests (32 bytes each) are broadcast to pick the texts to encode.
BROADCAST_DIGESTS = 20_000


def _stored(spark: SparkSession, target: str) -> DataFrame:
    """Cached ``digest, n_tokens``, each digest once even if two jobs stored it."""
    schema = "digest binary, n_tokens long"
    try:
        found = spark.read.schema(schema).parquet(target)
    except AnalysisException:  # nothing was stored for this tokenizer
        found = spark.createDataFrame([], schema)
    return found.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, cache_folder: str, vocabulary: str = "byte_bpe_50k.json",
                 id_column: str = "doc_id", text_column: str = "text",
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Tokens of every whole text: id, ``n_bytes`` (UTF-8) and ``n_tokens``, one row per row.

    ``cache_folder`` holds a table of counts by the digest of the normalised text, one
    folder for each tokenizer digest.  Texts whose digest is missing there are encoded,
    each distinct one once, and their counts are appended; a job that is stopped or
    repeated leaves at most counts that the next one uses.

    ``normalise`` may map texts to one form that has the same number of tokens (lower
    case, if the vocabulary ignores case).  ``vocabulary`` is a ``tokenizers`` file
    (.json) or a ``sentencepiece`` model, by path or by name in the folder TOKENIZER_DIR,
    on the driver and every executor.

    A NULL text counts as empty and has no tokens.  Rows with equal or NULL ids keep
    their own counts; an empty table gives no rows; other columns are not read.
    """
    spark = docs.sparkSession
    target = f"{cache_folder.rstrip('/')}/tokenizer={vocabulary_digest(vocabulary_path(vocabulary))}"
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(normalise(text), 256)).alias("digest")
    rows = durable(docs.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), digest))

    missing = durable(rows.select("digest").distinct().join(_stored(spark, target), "digest", "left_anti"))
    new = missing.count()
    if new:
        texts = docs.select(digest, normalise(text).alias("text"))
        if new <= BROADCAST_DIGESTS:
            texts = texts.join(F.broadcast(missing), "digest", "left_semi")
        once = texts.groupBy("digest").agg(F.first("text").alias("text")).join(missing, "digest", "left_semi")

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = text_encoder(vocabulary_path(vocabulary))
            for batch in batches:
                sizes = [len(encoder(t.as_py())) for t in batch.column(1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], names=["digest", "n_tokens"])

        once.select("digest", "text").mapInArrow(encode, "digest binary, n_tokens long").write.mode("append").parquet(target)
    return join_spread(rows, _stored(spark, target), "digest").select(F.col("id").alias(id_column), "n_bytes", "n_tokens")
