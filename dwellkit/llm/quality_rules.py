"""Rule-based cleaning: drop bad lines first, then documents that lose too much text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"

#: Phrases of notices and page furniture, matched in lower-cased lines.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "use cookies", "enable javascript", "sign up for", "subscribe to our", "log in to",
    "click here", "read more", "lorem ipsum")


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line and document rules.

    ``signs_per_word`` bounds markup signs, ``separators`` the share of words
    that are menu separators, ``capitals`` the share of letters in upper case,
    ``long_line`` the words from which a line needs a sentence end somewhere,
    ``keep`` the share of the text that must survive.
    """

    signs_per_word: float = 0.3
    separators: float = 0.15
    capitals: float = 0.6
    long_line: int = 30
    keep: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30
    window: int = 8


def _repeated_window_words(words: Column, width: int) -> Column:
    """Words inside ``width``-word windows that occur at least twice.

    Window hashes are sorted with their positions; equal neighbours repeat, and
    sorted positions give the covered words without counting overlaps twice.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - width),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)]))

    def let(value: Column, use) -> Column:
        """Evaluate ``value`` once and pass it to ``use``."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def covered(at: Column) -> Column:
        gaps = F.zip_with(at, F.slice(at, 2, F.size(at)),
                          lambda a, b: F.least(F.lit(width), F.coalesce(b - a, F.lit(width))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def positions(s: Column) -> Column:
        same = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda k: (
            (F.get(s, k)["h"] == F.get(s, k + 1)["h"]) | ((k > 0) & (F.get(s, k)["h"] == F.get(s, F.greatest(k - 1, F.lit(0)))["h"]))))
        return F.array_sort(F.transform(same, lambda k: F.get(s, k)["p"]))

    def count(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("p"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
            let(let(ordered, positions), covered))

    return F.when(F.size(words) <= width, F.lit(0).cast("long")).otherwise(let(let(hashes, windows), count))


def _good_line(line: Column, rules: LineRules) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules."""
    words = F.size(F.split(F.trim(line), _SPACE))
    letters = F.length(F.regexp_replace(line, r"[^\p{L}]+", ""))
    capitals = F.length(F.regexp_replace(line, r"[^\p{Lu}]+", ""))
    signs = F.regexp_count(line, F.lit(r"[#*$%&|<>]"))
    separators = F.regexp_count(line, F.lit(r"(?<!\S)[|»›·>/](?!\S)"))
    return ((signs <= rules.signs_per_word * words) & (separators <= rules.separators * words)
            & ((letters < 10) | (capitals <= rules.capitals * letters))
            & ((words < rules.long_line) | line.rlike(r"[.!?…。]"))
            & ~F.lower(line).rlike("|".join(BOILERPLATE)))


def apply_quality_rules(docs: DataFrame, rules: LineRules = LineRules(), id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Judge every whole text with built-in expressions only.

    Returns id, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (markup signs), ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in windows that occur twice or more),
    ``base_failed`` (too few words or too much repetition), ``kept`` and
    ``clean_text`` (the lines that passed).  A document is kept if it passes the
    base rules and its good lines hold at least ``keep`` of its characters.

    Each row is judged alone, without a shuffle.  A NULL text counts as empty and
    fails; repeated rows are judged alike; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    split = docs.select(
        F.col(id_column).cast("long").alias("id"), text.alias("text"),
        F.array_remove(F.split(text, _SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"))
    measured = split.select(
        "id", "lines", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_window_words(F.col("words"), rules.window).alias("n_repeat_words"),
        F.array_join(F.filter("lines", lambda line: _good_line(line, rules)), "\n").alias("clean_text"))
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    left = F.length(F.regexp_replace("clean_text", _SPACE, ""))
    return measured.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (left >= rules.keep * F.col("word_chars"))).alias("kept"), "clean_text")
