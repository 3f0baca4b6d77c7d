"""Quality rules over documents as a short-circuit cascade of Spark expressions.

Counts of words, symbols, repeated lines and repeated word windows come from one
pass over the text.  Two base rules always apply.  Further rules form a cascade: a
sample tells how much text each rule reads and how many documents it rejects, and the
rules that reject most for their cost run first.  A document that one rule rejects
never reaches the next.  The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeshelf.sources.tables import read_input

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED = 0.3
#: About how many documents the cost and selectivity of the rules are estimated on.
SAMPLE_ROWS = 1000
#: Cost of a character read by a regular expression, beside one read by another function.
PATTERN_COST = 10
WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: What each further rule rejects.  Columns of :func:`text_counts` and the text itself may be used.
RULES = {
    "symbols": "n_symbols > 0.2 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
    "repeated_lines": "n_dup_lines > 0.5 * (1 + length(text) - length(replace(text, '\n', '')))",
    "capitals": "length(regexp_replace(text, '[^A-Z]+', '')) > 0.5 * word_chars",
    "letters": "length(regexp_replace(text, '[^\\\\p{L}]+', '')) < 0.5 * word_chars",
    "exclamation": "length(text) - length(replace(text, '!', '')) > 0.5 * n_words",
}


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use; a null text has none.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word,
    equal to an earlier line) and ``n_repeat_words`` (words in windows of eight that occur twice or more).
    """
    text = F.coalesce("text", F.lit(""))
    core = F.btrim(text, F.lit(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    out = docs.withColumn("text", text) \
        .withColumn("_words", F.when(core == "", F.array().cast("array<string>")).otherwise(F.split(core, "[ \\t-\\r]+"))) \
        .withColumn("_lines", lines)
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w))}).drop("_words", "_lines")
    # Hashes of 2, 4 and then 8 words in a row.
    span = 1
    while span < WINDOW_WORDS:
        left = F.greatest(F.size("_hashes") - span, F.lit(0))
        out = out.withColumn("_hashes", F.zip_with(F.slice("_hashes", F.lit(1), left), F.slice("_hashes", F.lit(span + 1), left),
                                                   lambda a, b: F.xxhash64(a, b)))
        span *= 2
    # Only texts with a repeated window sort theirs.  Each step is a column of its own, because
    # an expression inside a lambda is evaluated again for every element.
    same = lambda p, k: F.coalesce(F.get("_pairs", k)["h"] == p["h"], F.lit(False))
    out = out.withColumn("_pairs", F.when(
        F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
        F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    out = out.withColumn("_at", F.sort_array(F.transform(
        F.filter("_pairs", lambda p, k: same(p, k - 1) | same(p, k + 1)), lambda p: p["i"])))
    covered = F.transform("_at", lambda i, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("_at", k + 1) - i, F.lit(WINDOW_WORDS))))
    return out.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")) \
        .drop("_hashes", "_pairs", "_at")


def rule_order(docs: DataFrame, rules: dict[str, str] = RULES) -> list[str]:
    """Names of the rules, those first that reject most documents of the sample for their cost; cheaper ones first among equals.

    A rule costs the characters that it reads of the sample's texts, more where a regular expression reads them, and a
    little for each document.  Unlike measured times, this gives one order for one sample,
    and a table read from files gives one sample.
    """
    sample = text_counts(docs.sample(min(1.0, SAMPLE_ROWS / max(docs.count(), 1)), seed=1))
    found = sample.agg(F.coalesce(F.avg(F.length("text")), F.lit(0.0)), *[F.count_if(F.expr(c)) for c in rules.values()]).first()
    reads = lambda c: len(re.findall(r"\btext\b", c)) + (PATTERN_COST - 1) * len(re.findall(r"\bregexp_\w+\(text\b|\btext r?like\b", c))
    cost = {name: 1 + found[0] * reads(condition) for name, condition in rules.items()}
    rejected = dict(zip(rules, found[1:]))
    return sorted(rules, key=lambda name: (-rejected[name] / cost[name], cost[name], name))


def apply_rules(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Judge every document: its columns, the counts, ``base_failed`` and ``kept``.

    ``base_failed`` holds for fewer than 20 words, or if repeated windows hold over 30 % of the words.
    ``kept`` is false for those and for documents that any further rule rejects.  Null and empty texts fail.
    Columns of ``docs`` with the name of a count are replaced.
    """
    counted = text_counts(docs)
    kept = F.when(F.col("base_failed"), F.lit(False))
    for name in rule_order(docs, rules):
        kept = kept.when(F.expr(rules[name]), F.lit(False))
    return counted.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")) \
        .withColumn("kept", kept.otherwise(F.lit(True)))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "text")
    return apply_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                    "base_failed", "kept")
