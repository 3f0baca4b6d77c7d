"""Benchmark passages in documents, by greedy string tiling.

A document and a benchmark item are candidates when they share five words in a row.
Greedy string tiling with running Karp-Rabin matching (Wise, 1993) then covers the
item with the longest common passages that don't overlap, whatever their order, so
reordered passages count too.  An item is found when the tiles cover enough of it.
Items of fewer than five words are found where all their words stand in a row.

The benchmark is a stated query set: it is read in blocks of bounded size, and every
block is held against all documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeshelf.llm.blocks import text_bytes
from lakeshelf.sources.tables import read_input

SEED_WORDS = 5
COVERAGE = 0.8
#: Characters of benchmark text in a block, at most (but for a longer item).
BLOCK_CHARS = 8_000_000

_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Characters of scripts without spaces, in UTF-8: Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile(rb"\xE0[\xB8-\xBF].|\xE1[\x80-\x82\x9E\x9F].|\xE3[\x81-\x83\x87\x90-\xBF].|[\xE4-\xE9]..|"
                       rb"\xEF[\xA4-\xAB].|\xEF\xBD[\xA6-\xBF]|\xEF\xBE[\x80-\x9F]|\xF0[\xA0-\xBF]..", re.DOTALL)
#: Their punctuation.
_MARKS = re.compile(rb"\xE3\x80[\x80-\x84\x88-\x9F]|\xE3\x83\xBB|\xEF\xBC[\x81-\x8F\x9A-\xA0\xBB-\xBF]|\xEF\xBD[\x80\x9B-\xA5]")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters and digits, A to Z in lower case; in scripts without spaces every character is a word."""
    if not text.isascii():
        text = _UNSPACED.sub(rb" \g<0> ", _MARKS.sub(b" ", text))
    return text.translate(_TO_WORDS).split()


def _rolling(ids: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` ids."""
    out = np.zeros(max(len(ids) - length + 1, 0), np.uint64)
    for k in range(length):
        out = out * _FACTOR + ids[k:k + len(out)].astype(np.uint64)
    return out ^ (out >> np.uint64(29))


def tile(item: np.ndarray, text: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Tiles as (place in item, place in text, length): the longest first, none shorter than ``least``, none overlapping."""
    free_item, free_text, tiles = np.ones(len(item), bool), np.ones(len(text), bool), []
    length = min(len(item), len(text))
    while length >= least:
        # Karp-Rabin: equal hashes of free runs of the searched length are compared word by word.
        runs = lambda ids, free: np.flatnonzero(np.convolve(free, np.ones(length), "valid") > length - 0.5)
        at_item, at_text = runs(item, free_item), runs(text, free_text)
        there: dict[int, list[int]] = {}
        hashes = _rolling(text, length)
        for j in at_text.tolist():
            there.setdefault(int(hashes[j]), []).append(j)
        hashes, matches = _rolling(item, length), []
        for i in at_item.tolist():
            for j in there.get(int(hashes[i]), ()):
                n = length
                if not np.array_equal(item[i:i + n], text[j:j + n]):
                    continue
                while i + n < len(item) and j + n < len(text) and free_item[i + n] and free_text[j + n] and item[i + n] == text[j + n]:
                    n += 1
                matches.append((-n, i, j))
        for n, i, j in sorted(matches):
            if free_item[i:i - n].all() and free_text[j:j - n].all():
                free_item[i:i - n] = free_text[j:j - n] = False
                tiles.append((i, j, -n))
                if not free_item.any():
                    return tiles
        length = length // 2 if length > 2 * least else length - 1 if length > least else 0
    return tiles


@dataclass
class Benchmark:
    """A block of benchmark items, as numbers for their words, with an index of their seeds."""

    numbers: dict[bytes, int]
    items: list[tuple[int, np.ndarray]]
    seeds: np.ndarray
    seed_items: np.ndarray
    #: By length: hashes of the items without a seed, and their item_ids by their words.
    short: dict[int, tuple[np.ndarray, dict[tuple[int, ...], list[int]]]]

    def _short_leaks(self, ids: np.ndarray) -> list[dict]:
        out = []
        for n, (hashes, items) in self.short.items():
            at = np.flatnonzero(np.isin(_rolling(ids, n), hashes))
            for run in {tuple(ids[a:a + n].tolist()) for a in at.tolist()}:
                out += [{"item_id": item_id, "coverage": 1.0, "tiles": 1} for item_id in items.get(run, ())]
        return out

    def leaks(self, text: bytes, coverage: float) -> list[dict]:
        words = words_of(text)
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        out = self._short_leaks(ids)
        if len(ids) < SEED_WORDS:
            return out
        known = np.flatnonzero(np.convolve(ids > 0, np.ones(SEED_WORDS), "valid") > SEED_WORDS - 0.5)
        if not len(known):
            return out
        hashes = _rolling(ids, SEED_WORDS)[known]
        first, last = np.searchsorted(self.seeds, hashes, "left"), np.searchsorted(self.seeds, hashes, "right")
        hits: dict[int, set[int]] = {}
        for at, a, b in zip(known[last > first].tolist(), first[last > first].tolist(), last[last > first].tolist()):
            for k in self.seed_items[a:b].tolist():
                hits.setdefault(k, set()).add(at)
        for k, places in hits.items():
            item_id, item = self.items[k]
            # Every tile lies within these words, so the rest of a long document is left out.
            keep = np.zeros(len(ids), bool)
            for at in places:
                keep[at:at + SEED_WORDS] = True
            if keep.sum() < coverage * len(item):
                continue
            kept = np.flatnonzero(keep)
            breaks = np.flatnonzero(np.diff(kept) > 1) + 1
            tiles = tile(item, np.insert(ids[kept], breaks, -1))
            covered = sum(n for _, _, n in tiles) / len(item)
            if covered >= coverage:
                out.append({"item_id": item_id, "coverage": covered, "tiles": len(tiles)})
        return out


def index_items(rows: list[tuple[int, str]], least_words: int = 1) -> Benchmark:
    """Index (item_id, text) rows of at least so many words.  Items of fewer than five words are indexed whole."""
    numbers: dict[bytes, int] = {}
    short: dict[int, dict[tuple[int, ...], list[int]]] = {}
    items, seeds, owners = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for item_id, text in rows:
        ids = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words_of((text or "").encode())], np.int64)
        if len(ids) < max(least_words, 1):
            continue
        if len(ids) < SEED_WORDS:
            short.setdefault(len(ids), {}).setdefault(tuple(ids.tolist()), []).append(item_id)
        own = np.unique(_rolling(ids, SEED_WORDS))
        seeds.append(own)
        owners.append(np.full(len(own), len(items)))
        items.append((item_id, ids))
    seeds, owners = np.concatenate(seeds), np.concatenate(owners)
    order = np.argsort(seeds, kind="stable")
    whole = {n: (np.concatenate([_rolling(np.array(run, np.int64), n) for run in found]), found) for n, found in short.items()}
    return Benchmark(numbers, items, seeds[order], owners[order], whole)


def leaked_items(text: Column, benchmark: DataFrame, coverage: float = COVERAGE, block_chars: int = BLOCK_CHARS,
                 least_words: int = 1) -> Column:
    """The items (``item_id``, ``text``) found in a text column, as an array of ``item_id``, ``coverage`` and ``tiles``.

    Null and empty texts hold none.  Repeated items are found as often as they occur.  Items with fewer than
    ``least_words`` words are not looked for.
    """
    spark = benchmark.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-(benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())]))

    def search(block: int) -> Column:
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(index_items([tuple(r) for r in rows], least_words))

        @F.arrow_udf("array<struct<item_id: long, coverage: double, tiles: int>>")
        def of(texts: pa.Array) -> pa.Array:
            data, bounds = text_bytes(texts)
            return pa.array([shared.value.leaks(data[a:b].tobytes(), coverage) for a, b in zip(bounds, bounds[1:])], kind)

        return of(text)

    return reduce(F.concat, map(search, range(blocks)))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, and how much of it: one row per document and item."""
    found = leaked_items(F.col("text"), read_input(spark, tables_dir, "benchmark"))
    return read_input(spark, tables_dir, "documents").select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")
