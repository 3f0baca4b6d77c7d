"""Candidate duplicate customers and erased customers."""

import random

from lakeshelf.plans import matching


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _expected(people):
    found = []
    shown = [(i, name, ip, " ".join(w for w in name.lower().split(" ") if w)) for i, name, ip in people
             if name and ip and name.strip(" ") and ip.strip(" ")]
    for i, a, ip, x in shown:
        for j, b, other, y in shown:
            if i < j and ip == other and 5 * (e := _edits(x, y)) <= (n := max(len(x), len(y))):
                found.append((i, j, a, b, ip, 1 - e / n))
    return sorted((1 + sum(f[-1] > g[-1] for f in found), *g) for g in found)


def test_merge_candidates_equal_all_comparisons(spark):
    rng = random.Random(5)
    people = [(900, None, "1"), (901, " ", "1"), (902, "Ann Lee", None), (903, "Ann Lee", " "), (904, "Ann Lee", "2")]
    for i in range(260):  # made-up names, many of them misspelled copies of earlier ones
        name = "".join(rng.choices("abcé ", k=rng.choice([1, 3, 4, 5, 6, 9, 10, 12, 15, 21, 26, 60])))
        if i % 3 and i > 5:
            letters = list(people[rng.randrange(5, len(people))][1])
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(letters) + 1)
                letters[at:at + rng.randrange(2)] = rng.choice(["", "x", "É", "  "])
            name = "".join(letters)
        people.append((i, name, rng.choice("123")))
    frame = spark.createDataFrame(people, "customer_id long, customer_name string, ip_address string")
    want = _expected(people)
    assert sorted(map(tuple, matching.merge_candidates(frame).collect())) == want
    assert len(want) > 100


def test_customers_are_computed_once(spark, counted):
    # Made-up companies whose names have most of their letters in common.
    people, seen = counted(spark.createDataFrame([(i, f"{chr(97 + i) * 6} trading ltd", "1") for i in range(20)] + [(20, "aaaaab trading ltd", "1")],
                                                 "customer_id long, customer_name string, ip_address string"))
    assert [(r.customer_id_a, r.customer_id_b) for r in matching.merge_candidates(people).collect()] == [(0, 20)]
    assert seen.value == 21
