"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Every document gets a 64-bit fingerprint: the majority, bit by bit, over the
hashes of its word shingles.  Two fingerprints link when they differ in at most
``distance`` bits, and linked documents form groups.

Candidates come from a covering family of bit masks (R. Pagh, "Locality-sensitive
hashing without false negatives", SODA 2016).  Bit i gets a non-zero vector m(i)
of distance + 1 bits; there is one table for each non-zero vector v, and its mask
holds the bits i with <m(i), v> odd.  The vectors of ``distance`` differing bits
never span the whole space, so some v is orthogonal to all of them: in that table
the two fingerprints are equal.  No pair within the distance is missed.

Copies cost nothing: only distinct fingerprints enter the tables.  A bucket is
searched inside one task while it is small.  The fingerprints of a larger one
link through shared midpoints instead: two fingerprints differ in at most 2k bits
exactly if some value is within k bits of both, so a group-by on those values
finds the same links without comparing pairs, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeshelf.llm.blocks import text_bytes
from lakeshelf.operators.graph import connected_components
from lakeshelf.session import new_workspace
from lakeshelf.sources.tables import read_input

SHINGLE_WORDS = 4
DISTANCE = 4
HASH_SEED = 42
#: Distinct fingerprints of a bucket that one task compares; larger buckets link through midpoints.
BUCKET_ROWS = 8192


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one text: a bit is set if it is set in over half the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles))
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit number (null and empty texts: 0)."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        data, bounds = text_bytes(texts)
        data = memoryview(np.ascontiguousarray(data))
        found = np.fromiter((fingerprint_of(bytes(data[a:b]), shingle_words) for a, b in zip(bounds, bounds[1:])),
                            np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of(text)


def covering_masks(distance: int = DISTANCE) -> list[int]:
    """One 64-bit mask for each table, as signed numbers; see the module's text."""
    vectors = 2 ** (distance + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        mask = sum(1 << i for i in range(64) if (1 + i % vectors & v).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _links_within(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is within the distance, at most one for each fingerprint.

    Grows one group at a time: what a fingerprint reaches leaves the rest, so a
    dense bucket takes far fewer comparisons than it has pairs.
    """
    links, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= distance
            if near.any():
                found = rest[near]
                links += zip(repeat(int(one)), found.tolist())
                reached += list(found)
                rest = rest[~near]
    return links


def _search_buckets(batches: Iterator[pa.RecordBatch], distance: int, bucket_rows: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by bucket in; links out, and the members of oversized buckets as rows without ``dst``."""
    links: list[tuple[int, int]] = []
    large: list[np.ndarray] = []

    def finish(members: np.ndarray, oversized: bool) -> None:
        if oversized or len(members) > bucket_rows:
            large.append(members)
        else:
            links.extend(_links_within(members, distance))

    def found() -> pa.RecordBatch:
        src = np.concatenate([np.array([a for a, _ in links], np.int64), *large])
        dst = [b for _, b in links] + [None] * (len(src) - len(links))
        links.clear()
        large.clear()
        return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst, pa.int64())], ["src", "dst"])

    held, held_bucket, oversized = np.zeros(0, np.int64), None, False
    for batch in batches:
        bucket, prints = (batch.column(i).to_numpy() for i in range(2))
        if not len(prints):
            continue
        starts = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(bucket)]])
        if bucket[0] == held_bucket:
            held = np.concatenate([held, prints[:starts[1]]])
        else:
            finish(held, oversized)
            held, oversized = prints[:starts[1]], False
        if len(starts) > 2:
            finish(held, oversized)
            for i in np.flatnonzero(np.diff(starts[1:-1]) > 1) + 1:
                finish(prints[starts[i]:starts[i + 1]], False)
            held, oversized = prints[starts[-2]:], False
        held_bucket = bucket[-1]
        if oversized or len(held) > bucket_rows:  # pass an oversized bucket on as it comes
            large.append(held)
            held, oversized = held[:0], True
        yield found()
    finish(held, oversized)
    yield found()


def _midpoint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints (column ``src``) that share a value within half the distance of both."""
    flips = [0]
    for n in range(1, distance // 2 + 1):
        flips += [sum(1 << i for i in bits) for bits in combinations(range(64), n)]
    flips = np.array(flips, np.uint64).view(np.int64).tolist()
    middle = prints.select("src", F.explode(F.transform(F.lit(flips), lambda x: x.bitwiseXOR(F.col("src")))).alias("mid"))
    least = middle.groupBy("mid").agg(F.min("src").alias("dst"), F.max("src").alias("last")) \
        .filter("dst < last").select("mid", "dst")
    return middle.join(least, "mid").select("src", "dst").filter("src != dst").distinct()


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct fingerprints (column ``fp``) within the distance.

    Not every pair within the distance is listed, but all such pairs are connected.
    """
    if distance % 2:
        raise ValueError("the distance must be even: shared midpoints are exact for even distances only")
    spark = prints.sparkSession
    buckets = F.array(*[F.xxhash64(F.lit(table), F.col("fp").bitwiseAND(F.lit(mask)))
                        for table, mask in enumerate(covering_masks(distance))])
    rows = prints.select(F.explode(buckets).alias("bucket"), "fp").repartition("bucket").sortWithinPartitions("bucket")
    path = new_workspace(spark, "simhash-links")
    rows.mapInArrow(lambda batches: _search_buckets(batches, distance, bucket_rows), "src long, dst long") \
        .write.parquet(path)
    found = spark.read.schema("src long, dst long").parquet(path)
    links = found.filter("dst is not null")
    oversized = found.filter("dst is null").select("src").distinct()
    if oversized.isEmpty():
        return links
    return links.unionByName(_midpoint_links(oversized, distance))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE,
                    bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Each document's fingerprint and group: ``(doc_id, fp, component_id)``, one row per input row.

    ``component_id`` is the least doc_id that links reach, the document itself included.  Null and
    empty texts have fingerprint 0 and link like any other.  Rows that share a doc_id are fingerprinted
    one by one.  A null doc_id never names a group unless the group has no other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_workspace(spark, "simhash")
    docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")).write.parquet(f"{path}/prints")
    prints = spark.read.parquet(f"{path}/prints")
    prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    groups = connected_components(fingerprint_links(distinct.select("fp"), distance, bucket_rows))
    groups.select(F.col("node").alias("fp"), F.col("component").alias("root")).write.parquet(f"{path}/groups")
    groups = distinct.join(spark.read.parquet(f"{path}/groups"), "fp", "left") \
        .select("fp", "least_id", F.coalesce("root", "fp").alias("root"))
    least = groups.groupBy("root").agg(F.min("least_id").alias("component_id"))
    # Written, so that the join below has a plain table on this side and a fingerprint with
    # very many copies can be split over tasks.
    groups.join(least, "root").select("fp", "component_id").write.parquet(f"{path}/components")
    return prints.join(spark.read.parquet(f"{path}/components"), "fp").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, by 4-word shingles and 4 differing bits."""
    groups = near_duplicates(read_input(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
