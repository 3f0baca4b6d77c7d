"""Spelling variants against comparing all words with each other, on small made-up words."""

import random

import numpy as np
import pandas as pd

from lakeshelf.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in kept if one_edit(w, x)] for w in kept}
    best = {w: min(x, key=lambda y: (-kept[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if kept[x] >= 5 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}


def random_words(seed: int, letters: str, words: int, longest: int) -> list[str]:
    rnd = random.Random(seed)
    return sorted({"".join(rnd.choice(letters) for _ in range(rnd.randint(5, longest))) for _ in range(words)})


def occurrences(spark, counts):
    words = spark.createDataFrame([(w, n, "x", 1) for w, n in counts.items()], "word string, n int, near string, cell int")
    return words.selectExpr("word", "near", "cell", "explode(sequence(1, n)) AS n")


def test_equals_comparing_all_pairs(spark):
    rnd = random.Random(1)
    counts = {w: rnd.choice([1, 4, 5, 25, 26, 125, 700]) for w in random_words(2, "abé", 900, 8)}
    counts |= {"separate": 700, "seperate": 100, "seperat": 20, "seperaÿ": 6, "short": 900, "a" * 3000: 6, "a" * 2999 + "b": 5, "a" * 3001: 30}
    found = spelling.spelling_variants(occurrences(spark, counts))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_variants(counts)


def test_cells_lose_no_pair():
    """Many small cells and deep trees find the same pairs as comparing all words."""
    words = pd.DataFrame({"word": [w for w in random_words(3, "abcde", 1500, 8) if len(w) >= 6]})
    words["n"] = np.arange(len(words)) % 7 + 5
    trees = {n: spelling.top_of_tree(spelling.letter_counts(spelling.letters_of(g.tolist())), 40)[0] for n, g in words["word"].groupby(words["word"].str.len())}
    dealt = spelling.deal_to_cells(words, trees)
    assert dealt["own"].sum() == len(words) and dealt.groupby(["length", "cell"]).ngroups > 20
    found = pd.concat(spelling.search_cell(g) for _, g in dealt.groupby(["length", "cell"])).groupby("word")["n_near"].sum()
    every = words["word"].tolist()
    want = {w: sum(one_edit(w, x) for x in every) for w in every}
    assert found.to_dict() == {w: n for w, n in want.items() if n}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "The ÉTÉ's end, x2y", "w"), (2, None, "w"), (3, "", "w"), (None, "Fin", "w")], "doc_id long, text string, word string")
    assert [tuple(r) for r in spelling.document_words(docs).collect()] == \
        [(1, "the"), (1, "ÉtÉ"), (1, "s"), (1, "end"), (1, "x"), (1, "y"), (None, "fin")]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("rare word",)], "word string")).count() == 0
