"""Passages that repeat across documents: every byte inside a long string that also starts earlier.

Comparing all strings of 100 bytes directly would take a row for every byte of the
corpus.  Instead the strings are dealt to runs that their own content determines, the
way minimizers do: each string holds one anchor, the 32 bytes with the least hash, and
neighbouring strings with the same anchor form a run.  Equal strings always lie in
runs with equal anchors, so:

* A run that repeats as a whole is removed from all places but the first.
* A run whose anchor occurs in no other run holds nothing that repeats.
* The other runs, at the edges of what repeats, go to shards by their anchor.  Each
  shard builds a suffix array (Larsson and Sadakane, 1999) with common prefixes (Kasai
  et al., 2001), which groups equal strings.  An anchor with too many runs for one
  shard takes several, merged by binary search.

Tasks drop the copies that they see themselves before the shuffle, so a passage in
very many documents sends few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakeshelf.llm.blocks import BLOCK_BYTES, row_blocks, text_bytes
from lakeshelf.session import new_workspace
from lakeshelf.sources.tables import read_input

#: Bytes that must repeat.
MATCH = 100
ANCHOR = 32
#: Bytes of text in a suffix array, at most.
SHARD_BYTES = 1 << 21
#: Strings of one anchor that a task remembers while it merges shards; what exceeds them is merged by a shuffle.
MERGED_ROWS = 1_000_000

#: Two keys, a document, and a place in it: the run's start, its number of strings and whether it has an earlier copy,
#: in one number, which keeps the largest shuffle small.
RUN = pa.schema([(name, pa.int64()) for name in ("anchor", "run", "doc_id", "place")])
RUN_TYPE = "anchor long, run long, doc_id long, place long"


def _run_rows(anchor: np.ndarray, run: np.ndarray, doc: np.ndarray, start: np.ndarray, n: np.ndarray,
              later: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of runs; a run with an earlier copy gets a key of its own, which spreads such rows."""
    anchor = np.where(later, start * 0x9E3779B1 + doc, anchor) & 0xFFFFFFFFFFFF
    columns = (anchor, np.where(later, 0, run), doc, start << 32 | n << 1 | later)
    for at in range(0, len(n), 50_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[at:at + 50_000]) for c in columns], schema=RUN)


def content_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and anchor of every run of strings with one anchor, within rows."""
    size = len(data) - MATCH + 1
    if size <= 0:
        return (np.zeros(0, np.int64),) * 3
    code = data.astype(np.uint32) * np.uint32(0x9E3779B1) + np.uint32(0x7F4A7C15)
    span = 1
    while span < ANCHOR:  # hashes of 2, 4, ... 32 bytes
        code = (code[:-span] ^ (code[:-span] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + code[span:] * np.uint32(0xC2B2AE35)
        code ^= code >> np.uint32(13)
        span *= 2
    least = (code.astype(np.uint64) << np.uint64(32)) | np.arange(len(code), dtype=np.uint64)
    width, span = MATCH - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    valid = row[:size] == row[MATCH - 1:]
    first = np.flatnonzero(valid & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:size] != row[:size - 1])]))
    # A run ends where the next begins or where strings would leave the row.
    ends = np.minimum(np.append(first[1:], size), bounds[row[first] + 1] - MATCH + 1)
    return first, ends - first, anchor[first]


def _later(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether an earlier place has the same keys."""
    order = np.lexsort([start, doc, *keys])
    same = np.ones(max(len(order) - 1, 0), bool)
    for key in keys:
        same &= key[order][1:] == key[order][:-1]
    # Rows with one doc_id are one document, so the same place twice is no repeat.
    first = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(order)), 0)) if len(order) else order
    out = np.zeros(len(order), bool)
    out[order] = (doc[order] != doc[order][first]) | (start[order] != start[order][first])
    return out


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in, runs out; those with an earlier copy in the same batch are marked and get a key of their own."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        data, bounds = text_bytes(batch.column(1))
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 5]
        for a, b in row_blocks(bounds):
            part, inner = data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]
            first, n, anchor = content_runs(part, inner)
            view = memoryview(part.tobytes())
            digest = lambda starts, ends: np.fromiter(
                (xxhash.xxh3_64_intdigest(view[s:e]) for s, e in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts)).view(np.int64)
            row = np.searchsorted(inner, first, "right") - 1
            found.append([digest(anchor, anchor + ANCHOR), digest(first, first + n + MATCH - 1), ids[a:b][row], first - inner[row], n])
        anchor, run, doc, start, n = map(np.concatenate, zip(*found))
        later = _later([run, anchor], doc, start)
        yield from _run_rows(anchor, run, doc, start, n, later)


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes and the rank of each: sorted by 7 bytes, then only groups of equals are refined, by doubling."""
    n = len(data)
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)])
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = key * np.uint64(257) + padded[k:k + n]
    order = np.argsort(key)
    head = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    depth, open_at = 7, np.flatnonzero(~(head & np.append(head[1:], True)))
    while len(open_at):
        members = order[open_at]
        group, then = rank[members], rank[np.minimum(members + depth, n)]
        sort = np.argsort((group << 32) | (then + 1))
        members, group, then = members[sort], group[sort], then[sort]
        order[open_at] = members
        head = np.concatenate([[True], (group[1:] != group[:-1]) | (then[1:] != then[:-1])])
        rank[members] = np.maximum.accumulate(np.where(head, open_at, 0))
        open_at = open_at[~(head & np.append(head[1:], True))]
        depth *= 2
    return order, rank[:n]


def common_prefixes(data: np.ndarray, order: np.ndarray, rank: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Common prefix of each suffix in ``order`` with the one before it.

    Kasai's scan, from all ``starts`` at once: the next suffix of a text shares at most one byte less.
    """
    n = len(data)
    words = np.lib.stride_tricks.as_strided(np.concatenate([data, np.zeros(16, np.uint8)]), (n + 8, 8), (1, 1)).copy().view("<u8")[:, 0]
    prefix, at, stop = np.zeros(n, np.int64), starts.copy(), np.append(starts[1:], n)
    shared = np.zeros(len(at), np.int64)
    while len(at):
        place = rank[at]
        other = order[np.maximum(place - 1, 0)]
        going = np.flatnonzero(place > 0)
        shared[place == 0] = 0
        while len(going):
            a, b = at[going] + shared[going], other[going] + shared[going]
            differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
            equal = np.where(differ == 0, 8, np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) // 8).astype(np.int64)
            room = n - np.maximum(a, b)
            shared[going] += np.minimum(equal, room)
            going = going[(equal == 8) & (room > 8)]
        prefix[place] = shared
        at, shared = at + 1, np.maximum(shared - 1, 0)
        live = at < stop
        at, stop, shared = at[live], stop[live], shared[live]
    return prefix


def shard_strings(pieces: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Strings of a shard of pieces, which begin at (doc, start).

    Returns the shard's bytes and for each string its place in them, its piece, and whether an earlier one is equal.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    order, rank = suffix_array(data)
    group = np.cumsum(common_prefixes(data, order, rank, begins) < MATCH)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    inside = (np.arange(len(data)) + MATCH <= (begins + sizes)[piece])[order]
    at, group = order[inside], group[inside]
    piece = piece[at]
    return data, at, piece, _later([group], doc[piece], start[piece] + at - begins[piece])


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with their contested runs in, the runs' text out."""
    schema = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("piece", pa.binary())])
    for batch in batches:
        for at in range(0, len(batch), 256):
            rows = batch.slice(at, 256)
            data, bounds = text_bytes(rows.column(1))
            found = [(run["anchor"], doc_id, run["start"], data[bounds[i] + run["start"]:][:run["n"] + MATCH - 1].tobytes())
                     for i, (doc_id, runs) in enumerate(zip(rows.column(0).to_pylist(), rows.column(2).to_pylist())) for run in runs
                     if bounds[i] + run["start"] + run["n"] + MATCH - 1 <= bounds[i + 1]]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], schema[k].type) for k in range(4)], schema=schema)


class _Known:
    """Strings of the anchor whose runs continue in the next shard, sorted by their hashes."""

    def __init__(self, most: int) -> None:
        self.most, self.anchor, self.keys, self.full = most, None, np.zeros((0, 2), np.int64), False

    def holds(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys[:, 0], keys[:, 0]), len(self.keys) - 1)
        return (self.keys[at] == keys).all(1)

    def add(self, keys: np.ndarray) -> None:
        keys = np.concatenate([self.keys, keys])
        self.keys = keys[np.argsort(keys[:, 0])]
        self.full = len(self.keys) > self.most


def _search_shards(batches: Iterator[pa.RecordBatch], shard_bytes: int, remembered: int) -> Iterator[pa.RecordBatch]:
    """Pieces sorted by anchor and place in; runs of strings with an earlier copy out.

    Strings of an anchor that outgrows what a task remembers come out with their hashes as keys, still to be compared.
    """
    known = _Known(remembered)

    def search(pieces: list[bytes], anchor: np.ndarray, doc: np.ndarray, start: np.ndarray) -> Iterator[pa.RecordBatch]:
        data, at, piece, later = shard_strings(pieces, doc, start)
        sizes = np.array([len(p) for p in pieces])
        docs, starts, anchors = doc[piece], start[piece] + at - (np.cumsum(sizes) - sizes)[piece], anchor[piece]
        view = memoryview(data.tobytes())

        def hashes(rows: np.ndarray) -> np.ndarray:
            digests = b"".join(xxhash.xxh3_128_digest(view[a:a + MATCH]) for a in at[rows].tolist())
            return np.frombuffer(digests, np.int64).reshape(-1, 2)

        # Earlier shards hold earlier places only, so what they have is an earlier copy.
        same = np.flatnonzero(~later & (anchors == known.anchor)) if known.anchor is not None else np.zeros(0, np.int64)
        keys = hashes(same)
        held = known.holds(keys)
        later[same[held]] = True
        if known.full:
            rest = same[~held]
            yield from _run_rows(keys[~held, 0], keys[~held, 1], docs[rest], starts[rest], np.ones(len(rest), np.int64), later[rest])
        if anchor[-1] != known.anchor:
            known.__init__(remembered)
            known.anchor = anchor[-1]
        if not known.full:
            known.add(hashes(np.flatnonzero(~later & (anchors == known.anchor))))
        found = np.flatnonzero(later)
        found = found[np.lexsort([starts[found], docs[found]])]
        docs, starts = docs[found], starts[found]
        first = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)])) if len(found) else found
        n = np.diff(np.append(first, len(found)))
        yield from _run_rows(first, first, docs[first], starts[first], n, np.ones(len(first), bool))

    rows: list[tuple] = []
    held = 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append(row)
            held += len(row[3])
            if held >= shard_bytes:
                anchor, doc, start, pieces = zip(*rows)
                yield from search(pieces, *map(np.array, (anchor, doc, start)))
                rows, held = [], 0
    if rows:
        anchor, doc, start, pieces = zip(*rows)
        yield from search(pieces, *map(np.array, (anchor, doc, start)))


def _marked(rows: DataFrame) -> DataFrame:
    """Unpack rows of runs; ``later`` if an earlier copy exists, ``contested`` if the anchor has several runs."""
    copies = Window.partitionBy("anchor", "run").orderBy("doc_id", "place")
    anchors = Window.partitionBy("anchor")
    at = F.struct("doc_id", F.shiftright("place", 32).alias("start"))
    return rows.withColumn("first", F.first(at).over(copies)) \
        .withColumn("contested", F.min("run").over(anchors) != F.max("run").over(anchors)) \
        .select("anchor", "doc_id", F.shiftright("place", 32).alias("start"),
                F.shiftright("place", 1).bitwiseAND(F.lit(0x7FFFFFFF)).alias("n"),
                ((F.col("place") % 2 == 1) | (F.col("first") != at)).alias("later"), "contested")


def repeated_spans(docs: DataFrame, shard_bytes: int = SHARD_BYTES, remembered: int = MERGED_ROWS) -> DataFrame:
    """Each document's ``doc_id``, ``text`` and ``repeats``: starts of strings of 100 bytes that also start earlier.

    Earlier means in a document with a lesser doc_id, or before in the same text.  ``repeats`` lists them as
    (``start``, ``n``): n strings from that byte on, in no order; it is null where nothing repeats.  Null texts are
    empty.  Rows that share a doc_id count as one document, and rows without one are left as they are.
    A task remembers about ``remembered`` strings of an anchor; beyond that they are compared by a shuffle.
    """
    spark, path = docs.sparkSession, new_workspace(docs.sparkSession, "repeats")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    known = docs.filter("doc_id is not null")
    _marked(known.mapInArrow(_read_runs, RUN_TYPE)).filter("later or contested") \
        .select("doc_id", "start", "n", F.when(~F.col("later"), F.col("anchor")).alias("anchor")).write.parquet(path)
    runs = spark.read.parquet(path)
    contested = runs.filter("anchor is not null").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("runs"))
    pieces = known.join(contested, "doc_id").select("doc_id", "text", "runs") \
        .mapInArrow(_cut_pieces, "anchor long, doc_id long, start long, piece binary") \
        .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    strings = _marked(pieces.mapInArrow(lambda batches: _search_shards(batches, shard_bytes, remembered), RUN_TYPE)).filter("later")
    repeats = runs.filter("anchor is null").select("doc_id", "start", "n").unionByName(strings.select("doc_id", "start", "n")) \
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))
    # Both joins read the documents by the same shuffle.
    nothing = F.lit(None).cast(repeats.schema["repeats"].dataType).alias("repeats")
    return known.join(repeats, "doc_id", "left").unionByName(docs.filter("doc_id is null").select("doc_id", "text", nothing))


def removed_runs(size: int, repeats: list[dict] | None) -> list[tuple[int, int]]:
    """Bytes covered by repeating strings, as maximal (start, end) runs."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], min(r["start"] + r["n"] + MATCH - 1, size)) for r in repeats or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        elif start < end:
            out.append((start, end))
    return out


def _digest(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    data, bounds = text_bytes(texts)
    out = []
    for a, b, found in zip(bounds.tolist(), bounds[1:].tolist(), repeats):
        text, spans = data[a:b].tobytes(), removed_runs(b - a, found.as_py())
        kept, done = hashlib.sha256(), 0
        for start, end in spans:
            kept.update(text[done:start])
            done = end
        kept.update(text[done:])
        out.append({"n_bytes": b - a, "n_removed": sum(e - s for s, e in spans), "n_spans": len(spans), "kept_sha256": kept.hexdigest()})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    digest = F.arrow_udf(_digest, "struct<n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string>")
    found = repeated_spans(read_input(spark, tables_dir, "documents"))
    return found.select("doc_id", digest("text", "repeats").alias("d")).select("doc_id", "d.*")
