"""Near-duplicates by SimHash fingerprints, matched through BK-trees.

Two documents are linked when their 64-bit fingerprints differ in few bits.
Fingerprints are dealt into shards that share half of their bits; each shard
gets a BK-tree, whose edges carry the Hamming distance between a node and its
parent, so a search within a radius follows only the edges whose distance
lies within that radius of the node's own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from staysense.llm.common import map_batches, stage, utf8
from staysense.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SHARD_LIMIT = 1024
"""Distinct fingerprints a BK-tree takes; larger shards are linked through shared neighbours instead."""


def simhash(words: list[bytes], shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a word sequence as a signed 64-bit number.

    A bit is 1 if it is set in over half of the shingles' XXH64 hashes, each
    repeat counted. Fewer words than a shingle are hashed whole; no word
    gives 0.
    """
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED)))
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash) of every whole text, lower-cased in A-Z."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield {"doc_id": batch.column(0), "simhash": [simhash(t.lower().split(), shingle_words) for t in texts]}

    return map_batches(docs.select(F.col(id_col).cast("bigint"), utf8(text_col)), run, "doc_id bigint, simhash bigint")


class BKTree:
    """Fingerprints in a tree whose children are keyed by their Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def add(self, fingerprint: int, item: int) -> None:
        if self.root is None:
            self.root = (fingerprint, item, {})
            return
        node = self.root
        while True:
            distance = (node[0] ^ fingerprint).bit_count()
            child = node[2].get(distance)
            if child is None:
                node[2][distance] = (fingerprint, item, {})
                return
            node = child

    def within(self, fingerprint: int, radius: int) -> Iterator[int]:
        """Items at most ``radius`` bits away."""
        queue = [self.root] if self.root else []
        while queue:
            own, item, children = queue.pop()
            distance = (own ^ fingerprint).bit_count()
            if distance <= radius:
                yield item
            queue += [c for d, c in children.items() if abs(d - distance) <= radius]


def tree_links(members: list[tuple[int, int]], radius: int) -> set[tuple[int, int]]:
    """Links (item, smaller item) that join the members of one shard as all pairs within the radius would."""
    tree, parent = BKTree(), {}

    def top(item: int) -> int:
        while parent.setdefault(item, item) != item:
            parent[item] = item = parent[parent[item]]
        return item

    for fingerprint, item in members:
        for other in tree.within(fingerprint, radius):
            a, b = top(item), top(other)
            parent[max(a, b)] = min(a, b)
        tree.add(fingerprint, item)
    return {(item, top(item)) for item in parent if top(item) != item}


def shard_masks(max_bits: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_bits`` agree on at least one.

    The 64 bits are cut into ``max_bits + 2`` blocks; at least two blocks are
    free of differing bits, so each pair of blocks is one mask.
    """
    cuts = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS, shard_limit: int = SHARD_LIMIT) -> DataFrame:
    """Links (a, b) that connect ``nodes`` (node, simhash) like all pairs within ``max_bits`` would.

    Only shards of up to ``shard_limit`` distinct fingerprints get a BK-tree.
    In larger ones, such as a huge family of near copies, each fingerprint
    names every value one bit away (for two bits): two fingerprints are within
    reach exactly if they name a common value, so grouping by value links them
    in time linear in their number.
    """
    masks = shard_masks(max_bits)
    shards = stage(
        nodes.select(
            "node",
            "simhash",
            F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("simhash").bitwiseAND(F.lit(signed(m))).alias("bits")) for i, m in enumerate(masks)))).alias("shard"),
        ).select("node", "simhash", "shard.mask", "shard.bits"),
        "simhash-shards",
    )
    sizes = stage(shards.groupBy("mask", "bits").count().where("count > 1"), "simhash-shards")
    shared = shards.join(sizes, ["mask", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        key, members = None, []
        for batch in batches:
            found = set()
            for *own, node, fingerprint in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != key:
                    found |= tree_links(members, max_bits)
                    key, members = own, []
                members.append((fingerprint & (1 << 64) - 1, node))
            yield {"a": [a for a, _ in found], "b": [b for _, b in found]}
        found = tree_links(members, max_bits)
        yield {"a": [a for a, _ in found], "b": [b for _, b in found]}

    small = shared.where(F.col("count") <= shard_limit).select("mask", "bits", "node", "simhash")
    links = map_batches(small.repartition("mask", "bits").sortWithinPartitions("mask", "bits"), run, "a bigint, b bigint")

    # Values reachable by flipping up to half of the allowed bits, rounded so that two such walks meet.
    large = shared.where(F.col("count") > shard_limit).select("node", F.col("simhash").alias("near")).distinct()
    flips = [signed(1 << i) for i in range(64)]
    one_bit = F.array(F.lit(0).cast("bigint"), *(F.lit(f).cast("bigint") for f in flips))
    walks = large
    for _ in range(max_bits // 2):
        walks = walks.select("node", F.explode(one_bit).alias("flip"), "near").select("node", F.col("near").bitwiseXOR(F.col("flip")).alias("near"))
    met = walks.groupBy("near").agg(F.min("node").alias("b"))
    if max_bits % 2:
        walks = walks.select("node", F.explode(one_bit).alias("flip"), "near").select("node", F.col("near").bitwiseXOR(F.col("flip")).alias("near"))
    return links.unionByName(walks.join(met, "near").select(F.col("node").alias("a"), "b").where("a <> b")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Fingerprint and component of every document: (doc_id, simhash, component_id).

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document's own included. Null and blank
    texts share fingerprint 0 and are linked like any other. Rows that repeat
    an id each return a row. A null id takes part under its fingerprint but
    never becomes a component's id unless all ids there are null.
    """
    prints = stage(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    # One node per distinct fingerprint, named by its smallest document id.
    nodes = stage(prints.groupBy("simhash").agg(F.min("doc_id").alias("node")), "simhash")
    found = connected_components(fingerprint_links(nodes.where("node is not null"), max_bits))
    named = stage(
        nodes.join(found, "node", "left").select("simhash", F.coalesce("component", "node").alias("component_id")), "simhash"
    )
    return prints.join(named, "simhash").select("doc_id", "simhash", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` whose id names their component; rows that repeat such an id all stay, as do null ids."""
    found = near_duplicates(docs, id_col, text_col, **settings)
    gone = stage(found.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct(), "near-duplicates")
    return docs.join(gone, id_col, "left_anti")
