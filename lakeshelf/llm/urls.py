"""URL filter: host rules first, then a classifier on the words of host and path.

Host names run words together.  A unigram model, counted over the visible text of
all pages, splits them into the most probable words (Viterbi).  A multinomial naive
Bayes model then scores the words of host and path.  It is learned from all URLs:
those whose words hold a seed word count as examples to block, the others as
examples to allow, so words that keep company with the seeds count as well.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeshelf.session import new_workspace
from lakeshelf.sources.tables import read_input

#: (host and path, verdict).  A rule fits its host, all subdomains, and paths that start with its own.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Words of unwanted sites.
SEEDS = ("adult", "bet", "betting", "bonus", "casino", "cheap", "escort", "farm", "gambling", "loan", "loans",
         "lottery", "nude", "pharmacy", "pills", "poker", "porn", "replica", "sex", "slots", "spam", "viagra", "xxx")
LONGEST_WORD = 24
#: Names in a host or path: runs of letters (with numerals such as a superscript two) or of digits.
NAMES = r"[\p{L}\p{Nl}\p{No}]+|[0-9]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty for null and without ``://``."""
    url = F.coalesce(url, F.lit(""))
    part = lambda n: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n)
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def best_split(name: str, words: dict[str, float], letter_cost: float = 4.0) -> list[str]:
    """The most probable words of a name (Viterbi); words without a log-probability cost more for each letter."""
    best, cut = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = [(best[start] + words.get(name[start:end], -letter_cost * (end - start) - 6), -start)
                   for start in range(max(0, end - LONGEST_WORD), end)]
        score, start = max(options)
        best.append(score)
        cut.append(-start)
    found, end = [], len(name)
    while end:
        found.append(name[cut[end]:end])
        end = cut[end]
    return found[::-1]


@dataclass
class Splitter:
    """Splits names into words by the counts of all words, a table of ``word`` and ``count``; the seeds are always known."""

    counts: DataFrame
    total: int
    seeds: tuple[str, ...] = SEEDS

    def split_names(self, names: DataFrame) -> DataFrame:
        """The ``words`` of each distinct ``name``.  A name meets only the words that occur in it, so no task holds them all."""
        total, rare = self.total, math.log(1 / self.total)
        seeds = {s: max(rare, -12.0) for s in self.seeds}
        spark, path = names.sparkSession, new_workspace(names.sparkSession, "names")
        names.select("name").distinct().withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
        names = spark.read.parquet(path)
        tails = names.select("id", "name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at")) \
            .select("id", F.substring("name", F.col("at"), F.lit(LONGEST_WORD)).alias("tail"))
        parts = tails.select("id", "tail", F.explode(F.sequence(F.lit(1), F.length("tail"))).alias("n")) \
            .select("id", F.substring("tail", F.lit(1), F.col("n")).alias("word"))
        known = parts.join(self.counts, "word").groupBy("id").agg(F.collect_list(F.struct("word", "count")).alias("known"))

        @F.arrow_udf("array<string>")
        def words(names: pa.Array, known: pa.Array) -> pa.Array:
            return pa.array([best_split(name, seeds | {k["word"]: math.log(k["count"] / total) for k in found or ()})
                             for name, found in zip(names.to_pylist(), known.to_pylist())], pa.list_(pa.string()))

        return names.join(known, "id", "left").select("name", words("name", "known").alias("words"))

    def split(self, name: str) -> list[str]:
        """The words of one name."""
        return self.split_names(self.counts.sparkSession.createDataFrame([(name,)], "name string")).first().words


def learn_words(texts: DataFrame, seeds: tuple[str, ...] = SEEDS) -> Splitter:
    """Count all words over all rows of a column ``html``, tags left out."""
    spark, path = texts.sparkSession, new_workspace(texts.sparkSession, "words")
    visible = F.regexp_replace(F.coalesce("html", F.lit("")), "<[^>]*>", " ")
    texts.select(F.explode(F.split(F.lower(visible), r"[^\p{L}]+")).alias("word")) \
        .filter(F.length("word").between(1, LONGEST_WORD)).groupBy("word").count().write.parquet(path)
    counts = spark.read.parquet(path)
    return Splitter(counts, (counts.agg(F.sum("count")).first()[0] or 0) + len(seeds) + 1, seeds)


def url_tokens(urls: DataFrame, splitter: Splitter) -> DataFrame:
    """The ``tokens`` of each ``row`` with a ``host`` and ``path``; rows without any are left out.

    Tokens are the words of the host, marked ``h:``, and of the path, marked ``p:``; a number becomes its length.
    """
    def names(side: str, text: Column) -> Column:
        name = lambda n: F.when(n.rlike("^[0-9]"), F.concat(F.lit("0"), F.least(F.length(n), F.lit(9)))).otherwise(n)
        return F.transform(F.regexp_extract_all(text, F.lit(NAMES), F.lit(0)), lambda n: F.struct(F.lit(side).alias("side"), name(n).alias("name")))

    spark, words, tokens = urls.sparkSession, new_workspace(urls.sparkSession, "words"), new_workspace(urls.sparkSession, "tokens")
    parts = urls.select("row", F.inline(F.concat(names("h:", F.col("host")), names("p:", F.lower("path")))))
    splitter.split_names(parts).write.parquet(words)
    parts.join(spark.read.parquet(words), "name").select("row", F.transform("words", lambda w: F.concat("side", w)).alias("tokens")) \
        .groupBy("row").agg(F.flatten(F.collect_list("tokens")).alias("tokens")).write.parquet(tokens)
    return spark.read.parquet(tokens)


def learn_bayes(tokens: DataFrame, urls: int, seeds: tuple[str, ...] = SEEDS) -> tuple[DataFrame, float]:
    """Log-odds to block for every ``token``, and the prior's, from the ``tokens`` of all URLs that have any."""
    spark, path = tokens.sparkSession, new_workspace(tokens.sparkSession, "odds")
    seeded = F.arrays_overlap("tokens", F.array(*[F.lit(f"{side}:{s}") for s in seeds for side in "hp"]))
    marked = tokens.select("tokens", F.coalesce(seeded, F.lit(False)).cast("int").alias("bad"))
    marked.select("bad", F.explode("tokens").alias("token")).groupBy("token") \
        .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).write.parquet(path)
    counts = spark.read.parquet(path)
    *sums, distinct = (x or 0 for x in counts.agg(F.sum("bad"), F.sum("good"), F.count("*")).first())
    share = lambda k, total: F.log((F.col(k) + 1) / F.lit(float(total + distinct + 1)))
    bad = marked.agg(F.sum("bad")).first()[0] or 0
    return counts.select("token", (share("bad", sums[0]) - share("good", sums[1])).alias("odds")), math.log((bad + 1) / (urls - bad + 1))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, seeds: tuple[str, ...] = SEEDS) -> DataFrame:
    """Judge every page's ``url``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_odds``.

    The verdict is the longest matching rule's, else ``block`` if the classifier's log-odds are positive.
    A null URL has an empty host and path, no words, and the prior's verdict.  Other columns are ignored.
    All counts stay in tables, so rare words are known however many there are.
    """
    spark, folder = pages.sparkSession, new_workspace(pages.sparkSession, "urls")
    host, path = url_parts(F.col("url"))
    pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"), path.alias("path")).write.parquet(folder)
    urls = spark.read.parquet(folder)
    tokens = url_tokens(urls, learn_words(pages, seeds))
    odds, prior = learn_bayes(tokens, urls.count(), seeds)
    # Sorted, so that equal URLs get equal sums.
    total = F.aggregate(F.array_sort(F.collect_list("odds")), F.lit(0.0), lambda a, b: a + b)
    scores = tokens.select("row", F.explode("tokens").alias("token")).join(odds, "token").groupBy("row").agg(total.alias("score"))
    return urls.join(scores, "row", "left").withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("block_odds", prior + F.coalesce("score", F.lit(0.0))) \
        .select("page_id", "host", "path", F.col("matched.rule").alias("rule"),
                F.coalesce("matched.verdict", F.when(F.col("block_odds") > 0, "block").otherwise("allow")).alias("verdict"), "block_odds")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block or allow every crawled page by its URL."""
    return judge_urls(read_input(spark, tables_dir, "pages"))
