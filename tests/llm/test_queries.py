"""What the corpus queries return, column by column, on small made-up tables."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeshelf.llm import contamination, language, packing, personal, quality, repeats, rules, simhash, toxicity
from tests.llm.test_corpus import brute_counts, brute_groups, brute_print, brute_repeats, documents, plain_spans, prose

#: Made-up personal data; no number or address is real.
PERSONAL = "Write to a.b@mail.example.org or call +1 212 555 0147 from 10.0.0.255, card 4111 1111 1111 1111."
NASTY, JUNK = "nastyword vileword ", "%%% $$$ ### "


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 60) for i in range(150)]
    bad = [f"{prose(i, 30)} {NASTY * 3}{prose(-i, 20)}" for i in range(1, 60)]
    junk = [JUNK.join(prose(2000 + i, 30).split()) for i in range(60)]
    other = [prose(3000 + i, 40).translate(str.maketrans("aeioukl", "yyøåæzj")) for i in range(60)]
    return [None, "", " \n\t", "12 34", *base, *bad, *junk, *other, *base[:3], base[5].replace("baker", "delan", 1), f"é {PERSONAL}\n{PERSONAL}"]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    langs = [None if not re.search("[a-z]", t or "") else "bb" if "ø" in t or "å" in t else "aa" for t in texts]
    docs = documents(spark, texts).drop("lang").join(spark.createDataFrame(list(enumerate(langs)), "doc_id long, lang string"), "doc_id")
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(NASTY in (t or "")), int(JUNK not in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    items = [(1, texts[10]), (2, prose(9000, 40)), (3, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows(query, spark, folder):
    found = query(spark, folder).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(by_id) == len(found)
    return by_id


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_simhash_groups(spark, folder, texts):
    prints = {i: brute_print(t) for i, t in enumerate(texts)}
    groups = brute_groups(prints, 4)
    got = rows(simhash.simhash_groups, spark, folder)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_personal_data(spark, folder, texts):
    got = rows(personal.personal_data, spark, folder)
    for i, text in enumerate(texts):
        spans, r = plain_spans(text or ""), got[i]
        listed = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[2] == k for s in spans) for k in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == sha(",".join(listed).encode())
        assert set(listed) <= set(r.spans.split(","))
    assert got[len(texts) - 1].n_email == 2


def test_document_rules(spark, folder, texts):
    got = rows(rules.document_rules, spark, folder)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_counts(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) and not (r.base_failed and r.kept)


def test_costly_rules_without_rejections_come_last(spark):
    docs = documents(spark, [f"{prose(i, 50)}{'!' * 40 * (i % 2)}" for i in range(40)])
    wanted = {"costly": "length(regexp_replace(text, '[a-z]+', '')) < 0", "cheap": "n_words < 0", "useful": "length(text) - length(replace(text, '!', '')) > 30"}
    assert [rules.rule_order(docs, wanted) for _ in range(3)] == [["useful", "cheap", "costly"]] * 3


def test_repeated_bytes(spark, folder, texts):
    got, gone = rows(repeats.repeated_bytes, spark, folder), brute_repeats(texts)
    for i, text in enumerate(texts):
        data, r = np.frombuffer((text or "").encode(), np.uint8), got[i]
        starts = np.flatnonzero(np.diff(np.concatenate([[0], gone[i].astype(int)])) == 1)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(data), gone[i].sum(), len(starts), sha(data[~gone[i]].tobytes()))


def test_contaminated_documents(spark, folder, texts):
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated_documents(spark, folder).collect()}
    assert found == {(i, 1) for i, t in enumerate(texts) if t == texts[10]}


def test_packed_sequences(spark, folder, texts):
    plain, places = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), defaultdict(list)
    pieces = defaultdict(dict)
    for r in packing.packed_sequences(spark, folder).collect():
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id][r.piece] = r
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        cut = [ids[k:k + 4096] for k in range(0, len(ids), 4096)]
        assert [(r.start, r.length, r.ids_crc32) for _, r in sorted(pieces[i].items())] == \
            [(4096 * k, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for k, c in enumerate(cut)]
    for placed in places.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 4096


@pytest.mark.parametrize("query,threshold,truth", [
    (toxicity.toxic_documents, 0.5, lambda t: NASTY in t), (quality.quality_scores, 0.3, lambda t: JUNK not in t)], ids=["toxicity", "quality"])
def test_learned_scores(spark, folder, texts, query, threshold, truth):
    got, right = rows(query, spark, folder), []
    assert len(got) == len(texts)
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= threshold)
        if r.held_out and len(texts[i] or "") > 20:
            right.append(r.predicted == truth(texts[i]))
    assert len(right) > 30 and np.mean(right) > 0.9


def test_document_languages(spark, folder, texts):
    got, right = rows(language.document_languages, spark, folder), []
    assert len(got) == len(texts)
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1
        if not re.search(r"[^\W\d_]", texts[i] or ""):
            assert r.lang_pred == "und"
        elif r.held_out:
            right.append(r.lang_pred == ("bb" if "ø" in texts[i] or "å" in texts[i] else "aa"))
    assert len(right) > 30 and np.mean(right) > 0.9
