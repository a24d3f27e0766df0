"""The best documents for each of a set of texts, ranked by the terms they share.

Scores weigh a term by its rarity and by how often a document of its length
has it.  Two hierarchies avoid most of them.  One groups items and one groups
documents; each node holds, per term, the largest weight below it.  The product
of two nodes bounds the score of every pair below them.  If it is under the
weakest score that still counts for any item of the node, all these pairs are
left out, which never changes a result.

Documents are cut into terms once for each block of items, and what they share
with the items is stored; each task then searches its own documents and
returns its best few for each item.  Blocks keep an item set of any size
within memory.

Defined cases: texts that are null or hold no term match nothing; documents
without an id count in the statistics but can't be found; every row is an item
or a document of its own, repeated or not.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmoslake.llm.staging import stored

BEST = 10
#: Characters of item texts handled in one pass over the documents.
BLOCK_CHARS = 2_000_000
#: Distinct terms of a group of items that is searched together, which bounds the width of its matrices.
GROUP_TERMS = 4096
#: Items below a node, documents below a node and below its parent, and documents searched at once.
ITEM_NODE, DOCUMENT_NODE, DOCUMENT_PARENT, BATCH = 8, 16, 128, 1024

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
# Every other byte becomes a space; A-Z become a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def shared_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and which terms of the vocabulary it has how often."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, ends, terms, times = [], [0], [], []
            for text in batch.column("text"):
                found = terms_of(text.as_py())
                counts = Counter(map(number, found))
                counts.pop(None, None)
                lengths.append(len(found))
                terms += counts.keys()
                times += counts.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(texts.mapInArrow(cut, "doc_id long, n long, terms array<int>, times array<int>"), "shared-terms")


class ItemGroup:
    """Items searched together: their terms, one row of zeros and ones for each, and the nodes above them."""

    def __init__(self, items: list[tuple[int, list[int]]]):
        self.numbers = np.array([i for i, _ in items])
        self.terms = np.unique(np.concatenate([np.array(t, np.int64) for _, t in items]))
        self.rows = np.zeros((len(items), len(self.terms)), bool)
        for k, (_, terms) in enumerate(items):
            self.rows[k, np.searchsorted(self.terms, terms)] = True
        self.node_starts = np.arange(0, len(items), ITEM_NODE)
        self.nodes = np.maximum.reduceat(self.rows, self.node_starts).astype(float)


def item_groups(items: list[list[int]]) -> list[ItemGroup]:
    """Items in groups of bounded width, those with the same rare terms (high numbers) beside each other."""
    groups, group, width = [], [], 0
    for i, terms in sorted(enumerate(items), key=lambda x: sorted(x[1], reverse=True)):
        if not terms:
            continue
        if group and width + len(terms) > GROUP_TERMS:
            groups.append(ItemGroup(group))
            group, width = [], 0
        group.append((i, terms))
        width += len(terms)
    return groups + ([ItemGroup(group)] if group else [])


class BestDocuments:
    """The best documents found so far for the items of a group."""

    def __init__(self, group: ItemGroup, best: int):
        self.group, self.best = group, best
        self.item, self.score, self.document = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        #: The score that a document must reach to count: the weakest of the best, or one if there are fewer.
        self.weakest = np.ones(len(group.rows))

    def add(self, item: np.ndarray, score: np.ndarray, document: np.ndarray) -> None:
        item, score, document = (np.concatenate(p) for p in ((self.item, item), (self.score, score), (self.document, document)))
        order = np.lexsort((document, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = order[place < self.best]
        self.weakest[item[place == self.best - 1]] = score[order[place == self.best - 1]]
        self.item, self.score, self.document = item[place < self.best], score[kept], document[kept]

    def search(self, documents: np.ndarray, weights: np.ndarray) -> None:
        """Take in documents, given each one's weight of every term of the group."""
        nodes = np.maximum.reduceat(weights, np.arange(0, len(weights), DOCUMENT_NODE))
        per_parent = DOCUMENT_PARENT // DOCUMENT_NODE
        parents = np.maximum.reduceat(nodes, np.arange(0, len(nodes), per_parent))
        for p, bounds in enumerate(parents @ self.group.nodes.T):
            open_nodes = bounds >= np.minimum.reduceat(self.weakest, self.group.node_starts)
            items = np.flatnonzero(np.repeat(open_nodes, ITEM_NODE)[: len(self.weakest)])
            if not len(items):
                continue
            rows = self.group.rows[items].astype(float)
            below = range(p * per_parent, min((p + 1) * per_parent, len(nodes)))
            possible = nodes[below.start : below.stop] @ rows.T >= self.weakest[items]
            found = []
            for node, these in zip(below, possible, strict=True):
                if these.any():
                    first = node * DOCUMENT_NODE
                    scores = weights[first : first + DOCUMENT_NODE] @ rows[these].T
                    row, column = np.nonzero(scores >= self.weakest[items[these]])
                    found.append((items[these][column], scores[row, column], documents[first + row]))
            if found:
                self.add(*(np.concatenate(x) for x in zip(*found, strict=True)))


def _ranked_block(documents: DataFrame, items: list[tuple[int, str]], best: int) -> DataFrame | None:
    """The best documents for a block of items (id, text), with each item's place in the block."""
    spark = documents.sparkSession
    item_terms = [set(terms_of(text)) for _, text in items]
    vocabulary = {t: k for k, (t, _) in enumerate(Counter(t for terms in item_terms for t in sorted(terms)).most_common())}
    if not vocabulary:
        return None
    postings = shared_terms(documents, vocabulary)
    size, total = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    rarity = np.array([math.floor(1000 * math.log((2 * size + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    shared = spark.sparkContext.broadcast((item_groups([[vocabulary[t] for t in terms] for terms in item_terms]), rarity))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, rarity = shared.value
        tops = [BestDocuments(g, best) for g in groups]
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH):
                part = batch.slice(first, BATCH)
                ids, n = part.column("doc_id").to_numpy(), part.column("n").to_numpy()
                row = np.repeat(np.arange(len(ids)), part.column("terms").value_lengths().to_numpy())
                term, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                # Whole numbers far below 2 ** 53, so sums of them are exact as floating-point numbers.
                length = 10 + 90 * n[row] * size // total
                weight = rarity[term] * (1_000_000_000 * times // (1000 * times + 8 * length))
                for top in tops:
                    column = np.minimum(np.searchsorted(top.group.terms, term), len(top.group.terms) - 1)
                    there = top.group.terms[column] == term
                    weights = np.zeros((len(ids), len(top.group.terms)))
                    weights[row[there], column[there]] = weight[there]
                    top.search(ids, weights)
        for top in tops:
            yield pa.RecordBatch.from_arrays(
                [pa.array(top.group.numbers[top.item]), pa.array(top.document), pa.array(top.score.astype(np.int64))], ["item", "doc_id", "score"])

    found = postings.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(k, i) for k, (i, _) in enumerate(items)], "item long, item_id long")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .join(names, "item").select("item_id", "rank", "doc_id", "score"))


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded length, one at a time."""
    block, chars = [], 0
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").toLocalIterator():
        if block and chars + len(row[1]) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append((row[0], row[1]))
        chars += len(row[1])
    if block:
        yield block


def best_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's best documents, equal scores by ascending doc_id."""
    ranked = [_ranked_block(documents, block, best) for block in item_blocks(items)]
    ranked = [r for r in ranked if r is not None]
    if not ranked:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, ranked)
