"""Line de-duplication with a tree of line templates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.sources.storage import checkpoint_root, durable, fresh_path

#: After a line break, or after the blank that follows a sentence end; most places fail the first, cheap test.
_BOUNDARY = r"(?<=[\n\x20])(?:(?<=\n)|(?<=[.!?]\x20))"
#: Characters between tokens, and what is shortened to one blank: any of them in a row, or one that is no blank.
_BLANKS = "\x20\t\n\v\f\r"
_GAP = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
#: A token with a digit.
_NUMBER = r"(?<![^\x20])[^\x200-9]*+[0-9][^\x20]*+"
#: A lookup table is broadcast up to this many rows, and shuffled beyond.
_BROADCAST_ROWS = 1_000_000
#: A template is frequent if more than one line in so many has it, so there are fewer frequent ones than this.
_FREQUENT = 1000


@dataclass(frozen=True)
class TemplateConfig:
    """When a recurring template is dropped.

    Numbers are variable fields of a line with at least ``words`` words, if these
    outnumber them; any other line recurs only with the same numbers.  A run of
    consecutive lines that recur in other documents goes if it has ``passage``
    tokens.  Of a shorter one, neighbouring lines go that are common (in at least
    ``common_documents`` different documents, however many there are in all) and
    together have ``common_tokens`` tokens, not counting lines without letters, such
    as brackets.

    Words become fields too, in the branches of the template tree: lines with equal
    token counts and equal first ``lead`` tokens.  A token is fixed if at least
    ``common_documents`` documents of the branch have it in that place, else it is a
    field.  At most one token in ``field_every`` may be a field, so that different
    sentences with the same beginning stay apart.
    """

    words: int = 3
    passage: int = 20
    common_tokens: int = 3
    common_documents: int = 12
    lead: int = 3
    field_every: int = 8


def split_lines(text: Column) -> Column:
    """Lines and their sentences, each with its separator, so that joining them gives the text."""
    return F.split(text, _BOUNDARY)


def _without_numbers(text: Column, config: TemplateConfig) -> Column:
    """The text with its numbers as fields, if enough words with letters are fixed."""
    general = F.regexp_replace(text, _NUMBER, "<*>")
    fixed = F.regexp_count(general, F.lit(r"\p{L}[^\x20]*"))
    enough = (fixed >= config.words) & (fixed > F.regexp_count(text, F.lit(_NUMBER)))
    return F.when(enough, general).otherwise(text)


def _parsed(lines: DataFrame, config: TemplateConfig) -> DataFrame:
    """Place of every line in the tree.

    ``size`` is its token count and ``leaf`` a hash of all tokens, where tokens with a
    digit are fields if enough words with letters are fixed.  Lines long enough for
    a word as field also have a ``branch`` and their ``tokens``, joined by blanks.
    """
    cleaned = lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select(
        "doc", "at", F.col("line").rlike(r"\p{L}").alias("worded"),
        F.regexp_replace(F.btrim("line", F.lit(_BLANKS)), _GAP, " ").alias("text"))
    # applied as a function, the patterns for numbers stay out of the code compiled for every line
    numbered = F.get(F.transform(F.array("text"), lambda text: _without_numbers(text, config)), F.lit(0))
    parsed = cleaned.select("doc", "at", "worded", F.size(F.split("text", " ")).alias("size"),
                            F.when(F.col("text").rlike("[0-9]"), numbered).otherwise(F.col("text")).alias("tokens"))
    long = F.col("worded") & (F.col("size") >= config.field_every)
    return parsed.select("doc", "at", "size", "worded", F.xxhash64("tokens").alias("leaf"),
                         F.when(long, F.xxhash64("size", F.substring_index("tokens", " ", config.lead))).alias("branch"),
                         F.when(long, F.col("tokens")).alias("tokens"))


def _lines_of(lines: DataFrame, templates: DataFrame, key: str, total: int) -> DataFrame:
    """Join lines with their templates; the few frequent ones are broadcast, so their lines stay where they are."""
    frequent = F.col("lines") > total / _FREQUENT
    near = F.broadcast(templates.where(frequent).drop("lines"))
    rest = lines.join(near.select(key), key, "left_anti")
    return lines.join(near, key).unionByName(rest.join(templates.where(~frequent).drop("lines"), key))


def _count_documents(lines: DataFrame, *keys: str) -> DataFrame:
    """Different documents, the first of them and all lines of each key; counted in parts before rows move."""
    return (lines.groupBy(*keys, "doc").agg(F.count("*").alias("lines")).groupBy(*keys)
            .agg(F.min("doc").alias("first"), F.count("*").alias("documents"), F.sum("lines").alias("lines")))


def _with_fields(lines: DataFrame, leaves: DataFrame, config: TemplateConfig) -> DataFrame:
    """Lines of common templates that have words as fields, without the template's first document.

    Only branches are looked at in which enough documents have lines that are not
    common as they stand.
    """
    root = fresh_path(checkpoint_root(lines.sparkSession), "fields")
    branches = durable(leaves.where((F.col("documents") < config.common_documents) & F.col("branch").isNotNull())
                       .groupBy("branch").agg(F.sum("documents").alias("documents"))
                       .where(F.col("documents") >= config.common_documents).select("branch"))
    if branches.count() <= _BROADCAST_ROWS:
        branches = F.broadcast(branches)
    (lines.join(branches, "branch", "left_semi")
     .select("doc", "at", "size", "branch", F.posexplode(F.split("tokens", " ")).alias("place", "token"))
     .select("doc", "at", "size", "branch", F.xxhash64("branch", "place", "token").alias("token"))
     .write.parquet(root + "/tokens"))
    tokens = lines.sparkSession.read.parquet(root + "/tokens")
    fixed = durable(_count_documents(tokens, "token").where(F.col("documents") >= config.common_documents).select("token", "lines"))
    # the hashes hold their places, so their exclusive or names the set of fixed tokens
    (_lines_of(tokens, fixed, "token", tokens.count()).groupBy("doc", "at", "size", "branch")
     .agg(F.count("*").alias("fixed"), F.bit_xor("token").alias("template"))
     .where((F.col("size") - F.col("fixed")) * config.field_every <= F.col("size"))
     .select("doc", "at", "size", F.xxhash64("branch", "template").alias("template"))
     .write.parquet(root + "/lines"))
    general = lines.sparkSession.read.parquet(root + "/lines")
    common = durable(_count_documents(general, "template").where(F.col("documents") >= config.common_documents)
                     .select("template", "first", "lines"))
    return (_lines_of(general, common, "template", general.count()).where("doc > first")
            .select("doc", "at", "size", F.col("size").alias("common")))


def drop_recurring_lines(docs: DataFrame, config: TemplateConfig = TemplateConfig(), id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Remove lines whose template recurs across documents.

    Returns all columns of ``docs`` with the cleaned ``text_column``, and
    ``_dropped`` (lines removed), which replaces an existing column of that name.
    The document with the smallest id keeps its lines, so each recurring passage
    stays once.  A line is cut at line breaks and sentence ends, because shared
    passages also start inside lines.

    Built-in expressions only.  Templates are counted by partial aggregates and
    joined back to the lines, so a line that a third of all documents share is
    never gathered.  NULL and empty texts and rows with a NULL id are returned
    unchanged; rows with the same id count as one document; an empty table gives
    no rows.
    """
    spark = docs.sparkSession
    path = fresh_path(checkpoint_root(spark), "lines")
    lines = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc"), F.posexplode(split_lines(F.col(text_column))).alias("at", "line"))
    _parsed(lines, config).write.option("compression", "zstd").parquet(path)
    lines = spark.read.parquet(path)

    # a leaf of one document only counts for its branch
    shared = F.col("documents") > 1
    (_count_documents(lines, "leaf", "branch").where(shared | F.col("branch").isNotNull())
     .select("branch", "documents", *[F.when(shared, F.col(c)).alias(c) for c in ("leaf", "first", "lines")])
     .write.parquet(path + "_leaves"))
    leaves = spark.read.parquet(path + "_leaves")
    templates = leaves.where(shared).select(
        "leaf", "first", "lines", (F.col("documents") >= config.common_documents).alias("common"))
    common = F.when(F.col("common"), F.when(F.col("worded"), F.col("size")).otherwise(0))
    repeated = (_lines_of(lines.select("doc", "at", "size", "worded", "leaf"), templates, "leaf", lines.count())
                .where("doc > first").select("doc", "at", "size", common.alias("common")))
    ranked = (repeated.unionByName(_with_fields(lines, leaves, config)).repartition("doc")
              .groupBy("doc", "at").agg(F.max("size").alias("size"), F.max("common").alias("common"))
              .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("at", "size", "common"))).alias("lines")))
    # consecutive lines have a constant difference of position and rank
    run = F.col("line.at") - F.col("rank")
    passage = F.col("tokens") >= config.passage
    chosen = F.when(passage, F.col("lines")).otherwise(F.filter("lines", lambda line: line["common"].isNotNull()))
    runs = (ranked.select("doc", F.posexplode("lines").alias("rank", "line"))
            .groupBy("doc", run.alias("run"))
            .agg(F.sum("line.size").alias("tokens"), F.sort_array(F.collect_list("line")).alias("lines"))
            .select("doc", "run", passage.alias("passage"), F.posexplode(chosen).alias("rank", "line"))
            .groupBy("doc", "run", "passage", run.alias("part"))
            .agg(F.min("line.at").alias("lo"), F.max("line.at").alias("hi"), F.sum("line.common").alias("common"))
            .where(F.col("passage") | (F.col("common") >= config.common_tokens))
            .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("lo", "hi"))).alias("runs")))

    joined = docs.alias("docs").join(runs.alias("found"), F.col(f"docs.{id_column}").cast("long") == F.col("found.doc"), "left")
    found, whole = F.col("found.runs"), F.col(f"docs.{text_column}")

    def kept(parts: Column) -> Column:
        after = F.concat(F.array(F.lit(0)), F.transform(found, lambda r: r["hi"] + 1))
        until = F.concat(F.transform(found, lambda r: r["lo"]), F.array(F.size(parts)))
        return F.array_join(F.flatten(F.zip_with(after, until, lambda a, b: F.slice(parts, a + 1, b - a))), "")

    text = F.when(found.isNull(), whole).otherwise(F.get(F.transform(F.array(split_lines(whole)), kept), F.lit(0)))
    dropped = F.aggregate(F.coalesce(found, F.array()), F.lit(0), lambda n, r: n + r["hi"] - r["lo"] + 1)
    return joined.select(*[text.alias(c) if c == text_column else F.col(f"docs.`{c}`") for c in docs.columns if c != "_dropped"],
                         dropped.alias("_dropped"))
