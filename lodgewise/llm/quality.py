"""Quality rules: a threshold table compiled into one Spark projection.

The measures of a text (counts of words, symbols, stop words, repeated lines
and repeated word windows) and the verdict of every rule are column
expressions, so a scan of the documents is all that happens: no shuffle and no
user function.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A null or empty text has no words and all its
measures are 0; the base rule then rejects it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.sources.tables import read_table

GAP_CHARS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SHOUTS = "!?"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "with", "as", "was", "be", "by", "this", "are",
    "der", "die", "das", "und", "zu", "den", "von", "mit", "ist", "des", "ein", "eine", "nicht", "dem", "auf", "für",
    "le", "la", "les", "et", "de", "du", "un", "une", "que", "qui", "est", "dans", "pour", "par", "sur", "au", "en",
    "el", "los", "las", "y", "del", "se", "con", "no", "su", "para", "al", "lo", "por", "una",
]


class Rule(NamedTuple):
    """A document passes when ``low <= measure <= high`` (None: no limit).

    A ratio to fewer than ``least`` words or lines says too little and passes.
    """

    name: str
    measure: str
    low: float | None
    high: float | None
    least: int = 0


# Ratios are measured against words, characters in words or non-empty lines.
RULES = [
    Rule("word_length", "word_chars / n_words", 2.0, 20.0),
    Rule("symbols", "n_symbols / word_chars", None, 0.05),
    Rule("shouting", "n_shouts / n_words", None, 0.30),
    Rule("stop_words", "n_stop_words / n_words", 0.02, None, 20),
    Rule("repeated_lines", "n_dup_lines / n_lines", None, 0.30, 7),
]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _chars_of(text: Column, chars: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a ``WINDOW``-word window which occurs at least twice.

    Windows are compared by a 64-bit hash of their words.  After sorting, equal
    windows are neighbours; the places of the repeated ones are then put back
    in text order and their lengths joined without counting a word twice.
    """
    def covered(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(found, start, lambda acc, at: F.struct(
            (at + WINDOW).alias("end"),
            (acc["total"] + at + WINDOW - F.greatest(at, acc["end"])).alias("total")), lambda acc: acc["total"])

    def repeated(by_hash: Column) -> Column:
        same = lambda e, j: F.get(by_hash, j)["h"].eqNullSafe(e["h"])
        twice = F.filter(by_hash, lambda e, j: ((j > 0) & same(e, F.greatest(j - 1, F.lit(0)))) | same(e, j + 1))
        return covered(F.sort_array(F.transform(twice, lambda e: e["at"])))

    def windows(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0)))
        hashes = F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WINDOW)]))
        return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            _let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))), repeated)))

    return _let(words, windows)


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules are stated in (replacing columns of the same names)."""
    t = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(t, F.lit(GAP_CHARS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(GAP_CHARS)) != "")
    return docs.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(t, GAP_CHARS, "")).cast("long"),
        "n_symbols": _chars_of(t, SYMBOLS),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(words),
        "n_lines": F.size(lines).cast("long"),
        "n_shouts": _chars_of(t, SHOUTS),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
    })


def compile_rules(rules: list[Rule]) -> Column:
    """The names of the rules that a row with measures breaks."""
    def broken(rule: Rule) -> Column:
        top, bottom = (F.col(x.strip()) for x in rule.measure.split("/"))
        value = top / F.nullif(bottom, F.lit(0))
        low = value < rule.low if rule.low is not None else F.lit(False)
        high = value > rule.high if rule.high is not None else F.lit(False)
        return F.when((low | high) & (bottom >= rule.least), F.lit(rule.name))
    return F.array_compact(F.array(*[broken(r) for r in rules]))


def quality_verdicts(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``broken_rules`` and ``kept``.

    ``base_failed`` rejects texts under 10 words and texts with over a fifth of
    their words in repeated five-word windows.  The rest is judged by ``rules``.
    """
    measured = with_measures(docs)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.withColumns({"base_failed": base, "broken_rules": compile_rules(rules or RULES)})
                    .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return quality_verdicts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                         "base_failed", "kept", "n_lines", "n_shouts", "n_stop_words", "broken_rules")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    judged = quality_verdicts(docs.select("text", F.struct(*[docs[c] for c in docs.columns]).alias("_row")))
    # A filter would be moved below the projection and compute the measures once per rule.
    return judged.select(F.explode(F.when(F.col("kept"), F.array("_row"))).alias("_row")).select("_row.*")
