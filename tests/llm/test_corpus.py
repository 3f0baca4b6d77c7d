"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakeshelf.llm import contamination, labels, language, packing, personal, quality, repeats, rules, simhash, toxicity, urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, anchor string, bin string"
WORDS = [a + b for a in "ba de fi go lu mo ra se ti vu".split() for b in "ker lan mis nor pel".split()]


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "", "", "", ",", ".", ".\n"]) for _ in range(words))


def documents(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "xx", "s", len(t or ""), "x", "y") for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 120) for i in range(12)]
    near = [t.replace("baker", "delan", 1) for t in base[:6]]
    return [None, "", " \t\n", "one", "É \u2028 ß", *base, *near, *base[:4], prose(99, 6000), "a" * 3000, "x y " * 400]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts).persist()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def brute_print(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, distance):
    groups = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and groups[a] != groups[b]:
                    groups[a] = groups[b] = min(groups[a], groups[b])
                    changed = True
    return groups


def test_simhash_groups(docs, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    want = {i: brute_print(t) for i, t in enumerate(texts)}
    assert {i: r.fp % 2 ** 64 for i, r in got.items()} == want
    assert {i: r.component_id for i, r in got.items()} == brute_groups(want, simhash.DISTANCE)


def test_covering_masks_miss_no_pair():
    rnd, masks = random.Random(1), simhash.covering_masks(4)
    for _ in range(3000):
        differ = sum(1 << i for i in rnd.sample(range(64), rnd.randint(0, 4)))
        assert any(differ & m % 2 ** 64 == 0 for m in masks)


@pytest.mark.parametrize("bucket_rows", [1, 10_000])
def test_large_buckets_give_the_same_groups(spark, bucket_rows):
    rnd = random.Random(2)
    centre = rnd.getrandbits(63)
    prints = {centre ^ sum(1 << i for i in rnd.sample(range(63), rnd.randint(0, 6))) for _ in range(60)}
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4, bucket_rows).collect()
    groups = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            assert (a ^ b).bit_count() <= 4
            groups[a] = groups[b] = min(groups[a], groups[b])
    assert groups == brute_groups({p: p for p in prints}, 4)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
                "card": 14 <= len(digits) <= 19 and sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(digits[::-1])) % 10 == 0,
                "phone": 10 <= len(digits) <= 15}[kind]
    return sorted(((m.start(), m.end(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])),
                  key=lambda s: (s[0], personal.KINDS.index(s[2])))


def test_personal_patterns_match_plain_ones():
    # All numbers and addresses are made up.
    parts = ["1", "255", "34", "4111 1111 1111 1111", ".", "-", " ", "+", "(", ")", "a", "b@", "@", "é", "%", "\n", "192.168.1.1", "+1 212 555 0147"]
    rnd = random.Random(1)
    for _ in range(5000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 18)))
        assert personal.base_spans(text) == plain_spans(text), text


def test_random_field_gradient_and_additions(spark):
    rng = np.random.default_rng(0)
    emissions, steps, tags = rng.normal(size=(5, 5)), rng.normal(size=(5, 5)), np.array([0, 1, 1, 4, 0])
    value, by_word, by_step = personal.likelihood_gradient(emissions, steps, tags)
    moved = emissions.copy()
    moved[2, 1] += 1e-6
    assert (personal.likelihood_gradient(moved, steps, tags)[0] - value) / 1e-6 == pytest.approx(by_word[2, 1], abs=1e-4)
    moved = steps.copy()
    moved[1, 4] += 1e-6
    assert (personal.likelihood_gradient(emissions, moved, tags)[0] - value) / 1e-6 == pytest.approx(by_step[1, 4], abs=1e-4)
    # Made-up numbers.
    rows = [(0, "ring (559) 555-3817 now or +1 (559) 555-3817"), (1, None), (2, ""), (3, "we met 12 people in 2019")]
    out = spark.createDataFrame(rows, "doc_id long, text string").select(personal.redact(F.col("text"), personal.train()).alias("t"))
    assert [r.t for r in out.collect()] == ["ring <PHONE> now or <PHONE>", None, "", rows[3][1]]


def brute_segments(scores):
    """Maximal segments by definition: the best segment, then the same left and right of it."""
    if not any(s > 0 for s in scores):
        return []
    best = max(((round(sum(scores[a:b]), 9), a - b, -a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))
    _, a, b = best
    return [*brute_segments(scores[:a]), (a, b), *((x + b, y + b) for x, y in brute_segments(scores[b:]))]


def test_maximal_segments():
    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = rng.normal(-0.3, 1, rng.integers(0, 14))
        assert [s[:2] for s in toxicity.maximal_segments(scores)] == brute_segments(scores.tolist())


def test_toxicity_finds_held_out_documents(docs):
    bad = [f"{prose(i, 60)} nastyword vileword {prose(-i, 40)}" for i in range(1, 61)]
    good = [prose(1000 + i, 100) for i in range(200)]
    model = toxicity.train(pd.DataFrame({"text": bad[:40] + good[:150], "label": [1] * 40 + [0] * 150}))
    score = lambda t: model.probability(np.array([sum(p[2] for p in model.passages(t.encode()))]))[0]
    assert all(score(t) >= 0.5 for t in bad[40:]) and all(score(t) < 0.5 for t in good[150:])
    assert all(0 <= r.s["score"] < 0.5 for r in docs.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect())
    assert 0 < toxicity.train(pd.DataFrame({"text": [], "label": []})).probability(np.zeros(1))[0] < 1


def test_quality_learns_junk(docs):
    junk = [re.sub(r"\b", "%%%", prose(i, 40)) for i in range(60)]
    good = [prose(1000 + i, 60) for i in range(150)]
    model = quality.train(pd.DataFrame({"text": junk[:40] + good[:100], "label": [0] * 40 + [1] * 100}))
    score = lambda t: model.scores(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]))[0]
    assert np.mean([score(t) < 0.5 for t in junk[40:]]) > 0.9 and np.mean([score(t) >= 0.5 for t in good[100:]]) > 0.9
    rows = docs.select("text", quality.quality(F.col("text"), model).alias("s")).collect()
    # A text's score doesn't depend on the texts beside it.
    assert all(r.s == pytest.approx(score(r.text or ""), abs=1e-9) for r in rows)


def brute_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_rules_count_exactly_and_order_does_not_matter(docs, texts):
    found = {r.doc_id: r for r in rules.apply_rules(docs).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_counts(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    turned = rules.apply_rules(docs, dict(reversed(rules.RULES.items())))
    assert {r.doc_id: r.kept for r in turned.collect()} == {i: r.kept for i, r in found.items()}


def test_language_gradient_and_accuracy(docs):
    rng = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in language.initial(3, rng).items()}
    x, y = rng.integers(97, 100, (6, 4)), np.array([0, 1, 2, 1])
    _, grad = language.loss_and_gradient(p, x, y)
    for name, at in (("gatesf", (1, 2)), ("candb", (0, 3)), ("inf", (98, 4)), ("out", (2, 1))):
        loss = []
        for step in (1e-2, -1e-2):
            moved = {k: v.copy() for k, v in p.items()}
            moved[name][at] += step
            loss.append(language.loss_and_gradient(moved, x, y)[0])
        assert (loss[0] - loss[1]) / 2e-2 == pytest.approx(grad[name][at], rel=0.05, abs=1e-4)
    other = lambda t: t.translate(str.maketrans("aeioukl", "yyøåæzj"))
    rows = [(prose(i, 30), "aa") for i in range(40)] + [(other(prose(i, 30)), "bb") for i in range(40)]
    model = language.train(pd.DataFrame(rows, columns=["text", "label"]), steps=80)
    get = docs.select("text", language.language(F.col("text"), model).alias("l")).collect()
    assert all(r.l["lang"] == "und" for r in get if not re.search(r"[^\W\d_]", r.text or ""))
    assert all(r.l["lang"] == "aa" for r in get if r.text and len(r.text) > 500 and "baker" in r.text)


def test_language_without_labelled_texts(docs):
    """With nothing to learn from, every text with a letter gets the one language there is."""
    for rows in ([], [("12 34", "aa")]):
        model = language.train(pd.DataFrame(rows, columns=["text", "label"]))
        assert {r[0] for r in docs.select(language.language(F.col("text"), model)["lang"]).collect()} == {"und"}


def brute_repeats(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        out[i] = gone
    return out


@pytest.mark.parametrize("shard_bytes,remembered", [(1 << 21, 1_000_000), (3000, 1_000_000), (3000, 5)])
def test_repeated_passages(docs, texts, shard_bytes, remembered):
    found = repeats.repeated_spans(docs, shard_bytes, remembered).collect()
    want = brute_repeats(texts)
    assert len(found) == len(texts)
    for r in found:
        gone = np.zeros(len((r.text or "").encode()), bool)
        for start, end in repeats.removed_runs(len(gone), r.repeats):
            gone[start:end] = True
        assert np.array_equal(gone, want[r.doc_id]), r.doc_id


def test_suffix_array_and_common_prefixes():
    rnd = random.Random(3)
    for _ in range(60):
        text = bytes(rnd.choice(b"ab") for _ in range(rnd.randint(1, 50))) * rnd.randint(1, 4)
        data = np.frombuffer(text, np.uint8)
        order, rank = repeats.suffix_array(data)
        want = sorted(range(len(text)), key=lambda i: text[i:])
        assert order.tolist() == want
        shared = [0] + [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(want, want[1:])]
        assert repeats.common_prefixes(data, order, rank, np.array([0])).tolist() == shared


def test_contamination_finds_reordered_passages(spark, docs):
    item = prose(5000, 40).replace("\n", " ").split()
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (10, prose(5001, 40))], "item_id long, text string")
    dirty = [f"{prose(1, 50)} {' '.join(item).upper()} {prose(2, 50)}", f"{' '.join(item[20:])} {prose(3, 9)} {' '.join(item[:20])}", " ".join(item[:20])]
    for block_chars in (8_000_000, 100):
        leaks = contamination.leaked_items(F.col("text"), benchmark, block_chars=block_chars).alias("l")
        assert [[x.item_id for x in r.l] for r in documents(spark, dirty).orderBy("doc_id").select(leaks).collect()] == [[7], [7], []]
        assert docs.select(leaks).filter(F.size("l") > 0).count() == 0


def test_contamination_finds_short_items_and_scripts_without_spaces(spark):
    items = ["Blue whale?", "one", "春眠不觉晓，处处闻啼鸟。", "สวัสดี", "...", "blue whale"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["a blue, whale", "whale blue ones", f"诗曰{items[2]}夜来风雨声", f"x{items[3]}ครับ", "one", "..."]
    leaks = contamination.leaked_items(F.col("text"), benchmark).alias("l")
    found = documents(spark, texts).select("doc_id", leaks).collect()
    assert {r.doc_id: sorted(x.item_id for x in r.l) for r in found} == {0: [0, 5], 1: [], 2: [2], 3: [3], 4: [1], 5: []}


def test_short_items_reject_no_documents(spark, tmp_path):
    """The pipeline drops documents for whole benchmark items, not for an answer like "the"."""
    item = prose(5000, 20)
    items = spark.createDataFrame([(1, "the"), (2, "Yes"), (3, " ".join(item.split()[:7])), (4, item)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, ["yes, the one", " ".join(item.split()[:7]), f"the {item} end"])
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()] == [0, 1]
    found = docs.select("doc_id", contamination.leaked_items(F.col("text"), items)["item_id"].alias("items")).collect()
    assert {r.doc_id: sorted(r["items"]) for r in found} == {0: [1, 2], 1: [3], 2: [1, 3, 4]}


def test_tiles_never_overlap():
    rng = np.random.default_rng(4)
    for _ in range(100):
        item, text = rng.integers(0, 3, 30), rng.integers(0, 3, 60)
        tiles = contamination.tile(item, text)
        used = [[k for t in tiles for k in range(t[side], t[side] + t[2])] for side in (0, 1)]
        assert all(len(u) == len(set(u)) for u in used)
        assert all(np.array_equal(item[i:i + n], text[j:j + n]) and n >= 5 for i, j, n in tiles)


def test_url_verdicts(spark):
    rows = [(1, "http://A.Example.NET/en/1?q"), (2, "https://example.com/de/x"), (3, "http://x.org/fr/"), (4, "nothing"), (5, None),
            (6, "http://cheappills.test/a"), (7, "http://bakerlan.test/a#b"), (8, "http://notexample.com/de/"), (9, "http://casino.test/x://y")]
    pages = spark.createDataFrame([(i, u, "<p>baker lan pills cheap</p>", "x") for i, u in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert [got[i].rule for i in range(1, 10)] == ["example.net/en/", "example.com/de/", "org/fr/"] + [None] * 6
    assert (got[1].host, got[1].path, got[4].host, got[5].path) == ("a.example.net", "/en/1", "", "")
    assert (got[6].verdict, got[7].verdict, got[9].host) == ("block", "allow", "casino.test")
    assert urls.learn_words(pages).split("bakerlan") == ["baker", "lan"]


def test_rare_url_words_count_among_very_many(spark):
    # 50,000 made-up words without a seed in them, all before "viagra" and "yellow" in the alphabet.
    word = lambda n: "".join("bcdfghjklm"[int(d)] for d in f"{n:05}")
    paths = ["/".join(word(100 * i + k) for k in range(100)) for i in range(500)]
    found = [f"http://{'casino' if i < 240 else 'bakery'}.test/{p}" for i, p in enumerate(paths)] + ["http://a.test/viagra", "http://a.test/visit"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(found)], "page_id long, url string, html string")
    verdicts = {r.page_id: r.verdict for r in urls.judge_urls(pages).collect()}
    assert (verdicts[500], verdicts[501]) == ("block", "allow")
    texts = spark.createDataFrame([(p,) for p in [*paths, *paths, "yellow zebra"]], "html string")
    assert urls.learn_words(texts).split("yellowzebra") == ["yellow", "zebra"]


def test_packing_is_an_exact_round_trip(docs, texts, tokenizer):
    pieces = sorted(packing.pack_documents(docs, tokenizer, 256).collect(), key=lambda r: (r.sequence_id, r.offset))
    plain, ids, ends = Tokenizer.from_file(tokenizer), {}, Counter()
    for r in pieces:
        assert r.offset == ends[r.sequence_id] and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ends[r.sequence_id] += r.length
        ids.setdefault(r.doc_id, {})[r.start] = r.ids
    assert max(ends.values()) <= 256 and len(ends) <= 1.1 * sum(ends.values()) / 256 + 1
    for i, text in enumerate(texts):
        assert [x for start in sorted(ids[i]) for x in ids[i][start]] == plain.encode(text or "", add_special_tokens=False).ids + [1]


def test_word_tokens_match_the_tokenizer(tokenizer):
    parts = ["don't", "'s", "WE'RE", "...", "é", "e\u0301", "x", "12", "%", " ", "\u00a0", "\n", "<", "\u0338", "ß", "İ", "'", ",", "<|endoftext|>", "<|EndOfText|>", "<|endof"]
    rnd, plain, fast = random.Random(5), Tokenizer.from_file(tokenizer), packing.WordTokens(tokenizer)
    for _ in range(3000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 10)))
        assert fast.ids(text.encode()).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_empty_tables(spark, tokenizer):
    none = documents(spark, [])
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.repeated_spans(none).count() == 0
    assert packing.pack_documents(none, tokenizer).count() == 0
    assert rules.apply_rules(none).count() == 0
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert len(labels.labelled_sample(none, spark.createDataFrame([], "doc_id long, label int"), 10)) == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b = prose(1, 120), prose(2, 120)
    docs = documents(spark, [a, a, b, a, a, b], [1, 1, 2, 2, None, 3])
    docs = docs.withColumnsRenamed({"anchor": "row", "bin": "row_key"})
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    kept = kept.collect()
    assert all((r.row, r.row_key) == ("x", "y") for r in kept)
    assert sorted(((r.doc_id or 0, r.text) for r in kept)) == [(0, a), (1, a), (2, b)]


def test_pipeline_keeps_columns(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, small_tables)
        assert docs.columns == columns, name
    assert 0.6 * before < docs.count() < before
    assert corpus_pipeline.run(spark, small_tables).select(F.countDistinct("doc_id")).first()[0] == docs.count()
