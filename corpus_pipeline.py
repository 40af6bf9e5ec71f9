"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)``: the session, what the stage before it
kept, and the folder of the other tables.  :func:`run` stores each result as
Parquet in the shared folder and reads it again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.llm.decontamination import drop_contaminated_documents
from dwellkit.llm.jobs import toxicity_model
from dwellkit.llm.line_templates import drop_recurring_lines
from dwellkit.llm.near_duplicates import drop_near_duplicates
from dwellkit.llm.packing import pack_documents
from dwellkit.llm.toxicity import drop_toxic_documents
from dwellkit.sources.storage import checkpoint_root, fresh_path


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents predicted toxic."""
    return drop_toxic_documents(docs, toxicity_model(spark, folder))


def without_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop passages that an earlier document has, and documents of which no word is left."""
    cleaned = drop_recurring_lines(docs).where((F.col("_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every remaining document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_recurring_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("packing", into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = fresh_path(checkpoint_root(spark), "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
