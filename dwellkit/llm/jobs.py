"""One job per corpus operator over a folder of Parquet tables.

Each job takes ``(spark, folder)``, reads the tables it needs in full and returns
the operator's result in a form that is easy to compare: ids, counts, digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.llm.chat_format import format_conversations, linear_threads, read_loss, read_turns
from dwellkit.llm.decontamination import benchmark_hits
from dwellkit.llm.line_templates import drop_recurring_lines
from dwellkit.llm.near_duplicates import NearDuplicateConfig, near_duplicate_components
from dwellkit.llm.packing import pack_documents
from dwellkit.llm.periodic_runs import periodic_runs
from dwellkit.llm.quality_model import score_quality
from dwellkit.llm.quality_rules import apply_quality_rules
from dwellkit.llm.sharding import write_shards
from dwellkit.llm.token_counts import count_tokens
from dwellkit.llm.toxicity import ToxicityConfig, ToxicityModel, id_remainder, labelled_sample, score_toxicity, train_toxicity
from dwellkit.llm.url_filter import UrlRule, judge_urls
from dwellkit.llm.whitening import whiten
from dwellkit.sources.storage import fresh_path, results_root

URL_RULES = (UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"),
             UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/"))
TOKEN_LIMIT = 512
SHARDS = tuple(f"shard-{k:03d}" for k in range(64))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read turns and trained text back from the result.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.
    """
    formatted = format_conversations(linear_threads(turns))
    read = formatted.select(F.col("tree").alias("conv_id"), "text", read_turns(F.col("text")).alias("turns"),
                            read_loss(F.col("text"), F.col("loss")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("text").cast("long").alias("formatted_chars"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    config = NearDuplicateConfig(width=3, percent=85, bands=24, rows=6)
    return near_duplicate_components(_table(spark, folder, "documents"), config)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out from learning."""
    usable = id_remainder("doc_id", 4) != 2
    scores = score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), usable)
    return scores.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    hits = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that recur across documents."""
    found = drop_recurring_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "text", F.col("_dropped").cast("long").alias("lines_dropped"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in shards, and return the shard where each is found."""
    path = fresh_path(results_root(spark), "document_shards")
    return write_shards(_table(spark, folder, "documents"), SHARDS, path).select("doc_id", "shard")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules and by the trust of its host."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based statistics and verdict of every document."""
    return apply_quality_rules(_table(spark, folder, "documents")).drop("clean_text")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, folder: str, config: ToxicityConfig = ToxicityConfig()) -> ToxicityModel:
    """Train on a bounded sample of labelled documents; a third of the ids is held out."""
    texts, toxic = labelled_sample(_table(spark, folder, "documents"), _table(spark, folder, "labels"), "toxic",
                                   id_remainder("doc_id", 3) != 1, config.sample, config.sample_chars)
    return train_toxicity(texts, toxic, config)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    scores = score_toxicity(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted into a new cache, and whether they exceed a limit."""
    counts = count_tokens(_table(spark, folder, "documents"), fresh_path(results_root(spark), "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """The strongest periodic run of every document, and digests of all runs and of the collapsed text.

    The strongest run has the most periods; on a tie the earlier start, then the shorter period counts.
    """
    found = periodic_runs(docs)
    listed = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    def more_periods(a, b):
        ahead = b["length"] * a["period"] - a["length"] * b["period"]
        return F.signum(F.when(ahead != 0, ahead).when(a["start"] != b["start"], a["start"] - b["start"])
                        .otherwise(a["period"] - b["period"])).cast("int")
    best = F.get(F.array_sort("runs", more_periods), F.lit(0))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")
                        ).select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                                 F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                                 "runs_sha256", "collapsed_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four main components, whitened."""
    return whiten(_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
