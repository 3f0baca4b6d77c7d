"""Packing of tokenized documents into training sequences of a fixed length.

Hierarchical residual packing: every task packs the documents it reads into
sequences by best fit (the open sequence with the least room that still
suffices).  Sequences that end up nearly full are final.  The others are few;
they become items themselves and are packed by best fit again, in rounds of
tasks of bounded size, until a round saves nothing.  Only sizes travel in these
rounds, never tokens.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from lakeshelf.llm.blocks import text_bytes
from lakeshelf.session import new_workspace
from lakeshelf.sources.tables import read_input

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
#: A sequence with less room than this share of its length counts as full.
SLACK = 0.01
#: Sequences that one task of a merging round packs.
ROUND_ITEMS = 200_000
#: Words whose token ids a worker remembers.
CACHE_WORDS = 400_000

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[ord("a"):ord("z") + 1] = True
# ASCII signs and digits.  An apostrophe may belong to the letters after it ('re).
_IS_SIGN = np.zeros(256, bool)
_IS_SIGN[33:127] = True
_IS_SIGN[ord("a"):ord("z") + 1] = _IS_SIGN[ord("'")] = False


class WordTokens:
    """Token ids of texts, by a tokenizer that lower-cases and never joins words or signs.

    Each distinct word is tokenized once and remembered.  Words end at white
    space and between a letter and a sign after it, where such a tokenizer
    starts a new token in any case.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def ids(self, text: bytes) -> np.ndarray:
        lowered = text.lower()
        if any(name in lowered for name in self.special):  # a special token's name stands for that token, wherever it is
            return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4")
        data = np.frombuffer(lowered, np.uint8)
        cuts = np.flatnonzero(_IS_LETTER[data[:-1]] & _IS_SIGN[data[1:]]) + 1
        words = np.insert(data, cuts, 32).tobytes().split()
        found = list(map(self.known.get, words))
        if None in found:
            new = {w for w, ids in zip(words, found) if ids is None}
            if len(self.known) + len(new) > CACHE_WORDS:
                self.known = {}
                new = set(words)
            self._learn(new)
            found = map(self.known.__getitem__, words)
        return np.frombuffer(b"".join(found), "<u4")

    def _learn(self, words: set[bytes]) -> None:
        """Plain words need neither the normalizer nor the splitting, which take most of the tokenizer's time."""
        others = [w for w in words if not w.isalpha()]
        encoded = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in others], add_special_tokens=False)
        self.known.update((w, struct.pack(f"<{len(x.ids)}I", *x.ids)) for w, x in zip(others, encoded))
        for w in words:
            if w.isalpha():
                ids = [t.id for t in self.model.tokenize(w.decode())]
                self.known[w] = struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(1)
def word_tokens(path: str) -> WordTokens:
    """One tokenizer for each worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokens(path)


class BestFit:
    """Open bins by the room they have left."""

    def __init__(self, capacity: int, first_bin: int) -> None:
        self.capacity, self.next_bin = capacity, first_bin
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if some bin has room r

    def place(self, size: int) -> tuple[int, int]:
        """The bin for an item, and the item's offset in it."""
        fits = self.rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
        else:
            room, at = self.capacity, self.next_bin
            self.next_bin += 1
        left = room - size
        if left:
            self.by_room[left].append(at)
            self.rooms |= 1 << left
        return at, self.capacity - room

    def underfull(self, slack: int) -> Iterable[tuple[int, int]]:
        """Bins with at least that much room, and their used sizes."""
        return ((at, self.capacity - room) for room in range(max(slack, 1), self.capacity) for at in self.by_room[room])


def _first_bin() -> int:
    return TaskContext.get().partitionId() << 36


def _pack_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, keep_ids: bool,
                  schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Documents in; their placed pieces out, and at the end one row without a piece for each underfull bin."""
    tokens, bins = word_tokens(tokenizer), BestFit(capacity, _first_bin())
    for batch in batches:
        docs = batch.column(0).to_pylist()
        data, bounds = text_bytes(batch.column(1))
        for first in range(0, len(docs), 512):
            rows = []
            for i in range(first, min(first + 512, len(docs))):
                ids = np.append(tokens.ids(data[bounds[i]:bounds[i + 1]].tobytes()), np.uint32(END_OF_TEXT)).astype("<u4")
                rows += [(docs[i], piece, start, part, len(part))
                         for piece, start in enumerate(range(0, len(ids), capacity))
                         for part in [ids[start:start + capacity]]]
            # Large pieces first: small ones then fill the gaps.
            placed = {k: bins.place(rows[k][4]) for k in sorted(range(len(rows)), key=lambda k: -rows[k][4])}
            columns = [[r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows], [r[4] for r in rows],
                       [zlib.crc32(r[3].tobytes()) for r in rows], [placed[k][0] for k in range(len(rows))],
                       [placed[k][1] for k in range(len(rows))], [r[3].view("<i4") if keep_ids else None for r in rows]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
    left = list(bins.underfull(int(SLACK * capacity)))
    columns = [None, None, None, [size for _, size in left], None, [at for at, _ in left], None, None]
    yield pa.RecordBatch.from_arrays([pa.nulls(len(left), f.type) if c is None else pa.array(c, f.type)
                                      for c, f in zip(columns, schema)], schema=schema)


def _merge_batches(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Underfull bins (``root``, ``size``) in; each one's new bin and offset, and the new bin's size and whether it is full."""
    names = ["root", "into", "shift", "size", "full"]
    items = sorted((-size, root) for batch in batches for root, size in zip(*(c.to_pylist() for c in batch.columns)))
    bins = BestFit(capacity, 0)
    placed = [bins.place(-size) for size, _ in items]
    used = [0] * bins.next_bin
    label: dict[int, int] = {}
    for (size, root), (at, _) in zip(items, placed):
        used[at] -= size
        label.setdefault(at, root)  # a bin is named after its first member, so names stay unique
    columns = [[root for _, root in items], [label[at] for at, _ in placed], [shift for _, shift in placed],
               [used[at] for at, _ in placed], [capacity - used[at] < SLACK * capacity for at, _ in placed]]
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()])], names)


def _merge_underfull(left: DataFrame, capacity: int, path: str) -> DataFrame:
    """Where each underfull bin (``bin``, ``size``) goes: ``(bin, root, shift)``."""
    spark = left.sparkSession
    moved = left.select("bin", F.col("bin").alias("root"), F.lit(0).cast("long").alias("shift"))
    items, count, turn = left.select(F.col("bin").alias("root"), F.col("size").cast("long").alias("size")), left.count(), 0
    while count > 1:
        tasks = -(-count // ROUND_ITEMS)
        # A new salt each round brings other bins together.
        items.repartition(tasks, F.xxhash64("root", F.lit(turn))) \
            .mapInArrow(lambda batches: _merge_batches(batches, capacity),
                        "root long, into long, shift long, size long, full boolean").write.parquet(f"{path}/round={turn}")
        step = spark.read.parquet(f"{path}/round={turn}")
        moved = moved.join(step.select("root", "into", F.col("shift").alias("more")), "root", "left") \
            .select("bin", F.coalesce("into", "root").alias("root"),
                    (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"))
        items = step.filter("root = into and not full").select("root", "size")
        before, count, turn = count, items.count(), turn + 1
        if tasks == 1 or count > 0.99 * before:
            break
    return moved


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   keep_ids: bool = True) -> DataFrame:
    """Place every document in sequences of at most ``sequence_tokens`` tokens.

    A document is its text's ids and one end-of-text id; a null or empty text is that id alone.
    Only documents longer than a sequence are cut.  Returns one row per piece: ``doc_id``, ``piece``
    (from 0), ``start`` (ids of the document before it), ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset`` (its place there, without gaps from 0) and, if asked for, the ids themselves as ``ids``.
    Repeated rows are packed as often as they occur; a null doc_id is kept; other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_workspace(spark, "packing")
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("bin", pa.int64()), ("offset", pa.int64()), ("ids", pa.list_(pa.int32()))])
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _pack_batches(batches, tokenizer, sequence_tokens, keep_ids, schema),
        "doc_id long, piece int, start long, length long, ids_crc32 long, bin long, offset long, ids array<int>"
    ).write.parquet(f"{path}/pieces")
    rows = spark.read.parquet(f"{path}/pieces")
    left = rows.filter("piece is null").select("bin", F.col("length").alias("size"))
    moved = _merge_underfull(left, sequence_tokens, f"{path}/rounds")
    packed = rows.filter("piece is not null").join(moved, "bin", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.coalesce("root", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"), "ids")
    return packed if keep_ids else packed.drop("ids")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens; the tokenizer lies in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_input(spark, tables_dir, "documents"), tokenizer, keep_ids=False)
