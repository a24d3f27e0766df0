"""Near-duplicate documents, found by circulant MinHash and confirmed exactly.

A document is the set of its distinct word shingles.  The first permutation
spreads the shingles over a ring of positions; the second gives every position
a rank.  Coordinate k of the signature is the shingle of smallest rank when the
ring is turned by k, so two permutations serve for all coordinates, and a
shingle's ranks lie side by side in memory.  Where several shingles share that
position, the smallest hash counts; so long texts, which fill the ring, differ
as well as short ones.  Bands of the signature bring candidates together, and
every link is confirmed on the full shingle sets.

* Documents with equal sets form one class; only the smallest id of a class is
  compared with others.
* Classes that share a band, directly or through others, form a block.  A
  block is compared in units of bounded size, so a very large group of
  near copies is spread over many tasks.  A unit reports only the links that
  join groups, never all pairs.
* With 40 bands of 5 coordinates, a pair at similarity 0.8 shares no band with
  a chance of about 1e-7.

Defined cases: a null or blank text has an empty set and is linked with
nothing; a text with fewer words than a shingle has all its words as its one
shingle; repeated rows are copies of each other.  A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoslake.llm.graph import components
from atmoslake.llm.staging import stored
from atmoslake.llm.textarrays import hashed_words, lower_ascii, mixed, random_words, shingles, text_blocks

BANDS, ROWS = 40, 5
RING_BITS = 18
#: Shingles that one comparing task holds for each of its two sides.
UNIT_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, its sorted distinct shingle hashes."""
    for first, end, data, offsets in text_blocks(texts):
        found, edges = shingles(*hashed_words(lower_ascii(data), offsets), size)
        for i in range(end - first):
            yield np.unique(found[edges[i] : edges[i + 1]])


class Ring:
    """The ranks of all ring positions, under every turn of the ring."""

    def __init__(self):
        self.order = np.argsort(random_words(1 << RING_BITS, 3))
        ranks = np.empty(len(self.order), np.uint32)
        ranks[self.order] = np.arange(len(ranks), dtype=np.uint32)
        width = BANDS * ROWS
        self.windows = np.lib.stride_tricks.sliding_window_view(np.concatenate((ranks, ranks[: width - 1])), width)

    def signature(self, found: np.ndarray) -> np.ndarray:
        """For every turn, the winning shingle of a non-empty sorted set."""
        shift = np.uint64(64 - RING_BITS)
        places = np.unique((found >> shift).astype(np.int64))
        least = np.minimum.reduce([self.windows[places[i : i + 512]].min(axis=0) for i in range(0, len(places), 512)])
        winners = (self.order[least] - np.arange(len(least))) % len(self.order)
        return found[np.searchsorted(found, winners.astype(np.uint64) << shift)]


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ring = Ring()
        factors = random_words(ROWS, 4) | np.uint64(1)
        band = random_words(BANDS, 5)
        for batch in batches:
            counts, keys, bands = [], [], []
            for found in shingle_sets(batch.column("text"), size):
                counts.append(len(found))
                keys.append((int(found.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(mixed(found)))) if len(found) else (0, 0))
                if len(found):
                    rows = ring.signature(found).reshape(BANDS, ROWS)
                    bands.append(mixed((mixed(rows) * factors).sum(axis=1, dtype=np.uint64) ^ band).view(np.int64))
                else:
                    bands.append(np.zeros(0, np.int64))
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            edges = np.concatenate(([0], np.cumsum([len(b) for b in bands]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                 pa.ListArray.from_arrays(edges, np.concatenate([np.zeros(0, np.int64), *bands]))],
                ["doc_id", "n_shingles", "key_sum", "key_mix", "bands"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.view(np.int64) for x in shingle_sets(batch.column("text"), size)]
            edges = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("block"), batch.column("units"),
                 pa.ListArray.from_arrays(edges, np.concatenate([np.zeros(0, np.int64), *found]))],
                ["doc_id", "block", "units", "found"])
    return run


def joining_links(sizes: np.ndarray, values: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets that join groups: enough of them to give every group.

    `values` holds the sets one after another.  The set that shares most with
    the others goes first and gathers its group; only sets outside that group
    are then compared with all others, which still meets every link that joins
    two groups.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, code = np.unique(values, return_inverse=True)
    holders = owner[np.argsort(code, kind="stable")]
    begins = np.concatenate(([0], np.cumsum(np.bincount(code))))
    edges = np.concatenate(([0], np.cumsum(sizes)))
    group = np.arange(len(sizes))
    links = []
    shared = np.add.reduceat(np.diff(begins)[code], edges[:-1]) / sizes
    first = int(shared.argmax())
    for x in [first, *(i for i in range(len(sizes)) if i != first)]:
        if x != first and group[x] == group[first]:
            continue
        own = code[edges[x] : edges[x + 1]]
        both = np.bincount(np.concatenate([holders[begins[c] : begins[c + 1]] for c in own]), minlength=len(sizes))
        for y in np.flatnonzero(100 * both >= percent * (sizes[x] + sizes - both)):
            if group[y] != group[x]:
                links.append((x, int(y)))
                group[group == group[y]] = group[x]
    return links


def _unit_links(percent: int):
    def run(unit: pa.Table) -> pa.Table:
        found = unit.column("found").combine_chunks()
        found = found.chunk(0) if isinstance(found, pa.ChunkedArray) else found
        sizes = np.diff(found.offsets.to_numpy())
        ids = unit.column("doc_id").to_numpy()
        links = joining_links(sizes, found.flatten().to_numpy(), percent) if len(ids) > 1 else []
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})
    return run


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id reachable over links of at least
    `percent` per cent Jaccard similarity; kept marks the document that has it.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(
        _sketch(shingle_words), "doc_id long, n_shingles long, key_sum long, key_mix long, bands array<long>"), "sketches")
    content = ["n_shingles", "key_sum", "key_mix"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*content)
                     .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")), "classes")

    members = classes.select("first_id", "n_shingles", F.explode("bands").alias("band"))
    heads = members.groupBy("band").agg(F.min("first_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    blocks = stored(components(members.join(heads, "band").select("head", "first_id")), "blocks")
    sized = blocks.join(classes.select(F.col("first_id").alias("node"), "n_shingles"), "node")
    parts = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / F.lit(UNIT_SHINGLES)).cast("int").alias("parts"))
    # A document of part p meets every other part q in the unit (lower, higher).
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    units = (blocks.join(parts, "component").withColumn("part", part)
             .select(F.col("node").alias("doc_id"), F.col("component").alias("block"),
                     F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                                 lambda q: F.least("part", q) * F.col("parts").cast("long") + F.greatest("part", q)).alias("units")))
    sets = (texts.join(units, "doc_id").mapInArrow(_sets(shingle_words), "doc_id long, block long, units array<long>, found array<long>")
            .select("doc_id", "block", F.explode("units").alias("unit"), "found"))
    links = sets.groupBy("block", "unit").applyInArrow(_unit_links(percent), "a long, b long")
    joined = components(links)

    named = (classes.join(joined, F.col("first_id") == F.col("node"), "left")
             .select(*content, F.coalesce("component", "first_id").alias("component_id")))
    return (sketches.drop("bands").join(named, content, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
