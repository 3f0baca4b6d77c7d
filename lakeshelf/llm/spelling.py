"""Spelling variants: frequent words with the words one edit away, grouped under the usual form.

A word becomes a point: how often it has each letter.  Inserting, deleting or replacing
one letter moves the point by at most two steps (one letter more, one fewer, or both).  The
words of each length lie in a k-d tree.  A word searches the trees of its own length and
of the lengths one below and above, entering only boxes that one edit can reach, and the
order of letters then decides.

The top of each tree is cut from a bounded sample of words and deals the words to cells of
some thousands each, so Spark spreads the search.  Every task builds the rest of
its tree in numpy.  The sample decides only how even the cells are, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from lakeshelf.session import new_workspace

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
#: A near word is a word's form if it occurs so many times as often.
FORM_RATIO = 5
#: Words that the tops of the trees are cut from, and words that a cell should hold.
SAMPLE_WORDS = 100_000
CELL_WORDS = 20_000
#: Letters fold into so many classes.  Folding only brings words nearer, so no pair is lost.
CLASSES = 64
LEAF_WORDS = 64
PAIRS_AT_ONCE = 1 << 20

#: Letters that an edit may add and take away, by how much longer the other word is.
EDITS = {-1: (0, 1), 0: (1, 1), 1: (1, 0)}

#: A tree is a cell's number, or a cut: (letter class, least count on the right, left tree, right tree).
Tree = int | tuple[int, int, "Tree", "Tree"]


def letters_of(words: list[str]) -> np.ndarray:
    """Words of one length as columns of code points."""
    codes = np.array(words).view(np.uint32).reshape(len(words), -1).T
    return np.ascontiguousarray(codes.astype(np.min_scalar_type(codes.max(initial=0))))


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word (column) has each class of letters, counted up to 255."""
    counts, rows = np.zeros((letters.shape[1], CLASSES), np.uint8), np.arange(letters.shape[1])
    for at in letters % CLASSES:
        counts[rows, at] += counts[rows, at] < 255
    return counts


def best_cut(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter class and least count that halve the words best, or None if all counts are equal."""
    shares = np.stack([(counts >= least).mean(0) for least in (1, 2, 3)])
    if not ((shares > 0) & (shares < 1)).any():
        wide = np.flatnonzero(counts.min(0) < counts.max(0))
        return (int(wide[0]), int(counts[:, wide[0]].max())) if len(wide) else None
    least, letter = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
    return int(letter), int(least) + 1


def top_of_tree(counts: np.ndarray, cell_words: float, first: int = 0) -> tuple[Tree, int]:
    """A tree with cells of at most so many of the given words, numbered from ``first``, and the next number."""
    cut = best_cut(counts) if len(counts) > cell_words else None
    if cut is None:
        return first, first + 1
    right = counts[:, cut[0]] >= cut[1]
    below, following = top_of_tree(counts[~right], cell_words, first)
    above, following = top_of_tree(counts[right], cell_words, following)
    return (*cut, below, above), following


class Reach:
    """Words on their way down a tree: which ones can still reach the box, and the edits it takes."""

    def __init__(self, counts: np.ndarray, more: np.ndarray, fewer: np.ndarray):
        """``more`` and ``fewer``: letters that may be added to each word and taken away."""
        self.counts, self.who = counts, np.arange(len(counts))
        self.more, self.fewer = more.astype(np.int16), fewer.astype(np.int16)
        self.low, self.high = {}, {}

    def enter(self, letter: int, least: int | None = None, most: int | None = None) -> Reach:
        """Those that can reach the part of the box with at least or at most so many of a letter."""
        has = self.counts[self.who, letter].astype(np.int16)
        side = object.__new__(Reach)
        side.counts, side.low, side.high, more, fewer = self.counts, self.low, self.high, self.more, self.fewer
        if least is not None:
            more = more - np.maximum(least - has, 0) + np.maximum(self.low.get(letter, 0) - has, 0)
            side.low = self.low | {letter: least}
        if most is not None:
            fewer = fewer - np.maximum(has - most, 0) + np.maximum(has - self.high.get(letter, 255), 0)
            side.high = self.high | {letter: most}
        stay = (more >= 0) & (fewer >= 0)
        side.who, side.more, side.fewer = self.who[stay], more[stay], fewer[stay]
        return side


def cells_reached(tree: Tree, reach: Reach) -> Iterator[tuple[int, np.ndarray]]:
    """Cells of a tree and the words that can reach each."""
    if not len(reach.who):
        return
    if isinstance(tree, int):
        yield tree, reach.who
    else:
        letter, least, below, above = tree
        yield from cells_reached(below, reach.enter(letter, most=least - 1))
        yield from cells_reached(above, reach.enter(letter, least=least))


def leaves_reached(points: np.ndarray, counts: np.ndarray, reach: Reach) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build the tree over ``points`` (rows of ``counts``) where it is searched: its leaves and the words that reach each."""
    if not len(reach.who):
        return
    cut = best_cut(counts[points]) if len(points) > LEAF_WORDS else None
    if cut is None:
        yield points, reach.who
        return
    letter, least = cut
    right = counts[points, letter] >= least
    yield from leaves_reached(points[~right], counts, reach.enter(letter, most=least - 1))
    yield from leaves_reached(points[right], counts, reach.enter(letter, least=least))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words of ``a`` (rows of the result) are one edit from which of ``b``, as columns of letters."""
    if len(a) > len(b):
        return one_edit_apart(b, a).T
    if len(a) == len(b):
        differ = np.zeros((a.shape[1], b.shape[1]), np.min_scalar_type(len(a)))
        for x, y in zip(a, b):
            differ += x[:, None] != y
        return differ == 1
    same = np.ones((a.shape[1], b.shape[1]), bool)  # so far without the additional letter of b
    shifted = np.zeros_like(same)
    for x, y, following in zip(a, b, b[1:]):
        shifted |= same
        shifted &= x[:, None] == following
        same &= x[:, None] == y
    return same | shifted


def search_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words within one cell: ``word``, ``n_near``, and the most frequent one as ``near`` and ``near_n``.

    ``rows`` has ``word``, its count ``n``, and ``own``: whether the cell holds the word or the word only searches it.
    """
    own = rows[rows["own"]].sort_values(["n", "word"], ascending=[False, True])
    found = [pd.DataFrame({"word": pd.Series(dtype=object), "n_near": pd.Series(dtype=int), "near": pd.Series(dtype=object), "near_n": pd.Series(dtype=int)})]
    if len(own):
        points, lengths = letters_of(own["word"].tolist()), rows["word"].str.len().to_numpy()
        counts = letter_counts(points)
        for longer, (more, fewer) in EDITS.items():
            words = rows["word"][lengths == len(points) - longer].to_numpy()
            if not len(words):
                continue
            letters = letters_of(words.tolist())
            near, best = np.zeros(len(words), np.int64), np.full(len(words), len(own))
            reach = Reach(letter_counts(letters), np.full(len(words), more), np.full(len(words), fewer))
            for leaf, who in leaves_reached(np.arange(len(own)), counts, reach):
                for start in range(0, len(who), step := max(1, PAIRS_AT_ONCE // len(leaf))):
                    some = who[start:start + step]
                    word, point = np.nonzero(one_edit_apart(letters[:, some], points[:, leaf]))
                    np.add.at(near, some[word], 1)
                    np.minimum.at(best, some[word], leaf[point])
            hit = near > 0
            found.append(pd.DataFrame({"word": words[hit], "n_near": near[hit], "near": own["word"].to_numpy()[best[hit]],
                                       "near_n": own["n"].to_numpy()[best[hit]]}))
    return pd.concat(found)


def deal_to_cells(words: pd.DataFrame, trees: dict[int, Tree]) -> pd.DataFrame:
    """Every word once for each cell it can reach by one edit: ``length`` and ``cell``, ``word``, ``n`` and ``own``."""
    out = []
    for length, group in words.groupby(words["word"].str.len()):
        counts = letter_counts(letters_of(group["word"].tolist()))
        for longer, (more, fewer) in EDITS.items():
            tree = trees.get(length + longer, 0)
            home = {}
            if not longer:  # a word lies in the one cell that it reaches without an edit
                nothing = np.zeros(len(group), int)
                home = dict(cells_reached(tree, Reach(counts, nothing, nothing)))
            for cell, who in cells_reached(tree, Reach(counts, np.full(len(group), more), np.full(len(group), fewer))):
                own = np.isin(who, home.get(cell, [])) if not longer else False
                out.append(group.iloc[who].assign(length=length + longer, cell=cell, own=own))
    return pd.concat(out) if out else words.assign(length=0, cell=0, own=False)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Words one edit away: ``word``, ``n_near``, and the most frequent of them as ``near`` and ``near_n``.

    ``vocabulary`` has distinct ``word``, each with its count ``n``.  Words without a near word are left out.
    """
    total = max(vocabulary.count(), 1)
    sample = vocabulary.select("word").sample(min(1.0, SAMPLE_WORDS / total), 1).toPandas()["word"]
    share = len(sample) / total
    trees = {int(length): top_of_tree(letter_counts(letters_of(group.tolist())), max(CELL_WORDS * share, 8))[0]
             for length, group in sample.groupby(sample.str.len())}
    dealt = vocabulary.select("word", "n").mapInPandas(lambda batches: (deal_to_cells(words, trees) for words in batches),
                                                       "word string, n long, length int, cell int, own boolean")
    found = dealt.groupBy("length", "cell").applyInPandas(search_cell, "word string, n_near long, near string, near_n long")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")) \
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n"))


def document_words(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in the texts, A to Z in lower case, as ``doc_id`` and ``word``; a null text has none."""
    runs = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")) \
        .withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _roots(forms: DataFrame, path: str) -> DataFrame:
    """Follow ``form`` from word to word to the last one, as ``root``.  A form is more frequent than its word, so paths end."""
    spark, turn = forms.sparkSession, 0
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{path}/roots-0")
    while True:
        roots = spark.read.parquet(f"{path}/roots-{turn}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        turn += 1  # each turn doubles the steps
        roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")) \
            .write.parquet(f"{path}/roots-{turn}")
        roots = spark.read.parquet(f"{path}/roots-{turn}")
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group the spellings of frequent words; ``words`` has one row with ``word`` for every occurrence.

    Kept are words of at least six letters that occur at least five times.  Two are near if one inserted,
    deleted or replaced letter turns one into the other.  Returns ``word``; ``form``, its most frequent near word
    (of equals the first in code-point order) if that occurs five times as often, else null; ``root``, the last word that
    forms lead to; its count ``n``; ``n_near``; and the form's count ``form_n``.  Null words are ignored.
    """
    spark, path = words.sparkSession, new_workspace(words.sparkSession, "spelling")
    words.filter(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n")) \
        .filter(F.col("n") >= MIN_COUNT).write.parquet(f"{path}/words")
    vocabulary = spark.read.parquet(f"{path}/words")
    usual = F.col("near_n") >= FORM_RATIO * F.col("n")
    vocabulary.join(near_words(vocabulary), "word", "left") \
        .select("word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.when(usual, F.col("near_n")).alias("form_n")).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    roots = _roots(forms.filter("form is not null"), path)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
