"""Benchmark passages in documents, found with a few edits allowed.

A passage that holds a test item with at most e edits must hold at least one of
any e + 1 pieces of the item unchanged.  One automaton finds all pieces of all
items in a single walk through a text.  Around each hit, Myers' bit-parallel
algorithm gives the least edit distance between the item and any stretch of
the text, and the item counts as found if that is within its budget.

The items go to the tasks in blocks of bounded size, each a pass over the
documents.  Case and the kind of white space do not count.

Only whole words of a text are compared, for items of every length.  A short
item may stand in a text by chance; `item_chars` lets the caller decide.

Defined cases: null or blank texts and items match nothing; repeated rows give
repeated matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.05
BLOCK_CHARS = 8_000_000


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def end_distances(item: str, text: str, whole: bool = False) -> Iterator[int]:
    """For every place of the text, from its start to its end: the fewest edits that turn
    the item into a stretch that ends there, or with `whole`, into all of the text up to there."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, score = full, 0, len(item)
    yield score
    for c in text:
        equal = masks.get(c, 0)
        diagonal = (((equal & more) + more) ^ more) | equal | less
        up, down = less | (full & ~(diagonal | more)), more & diagonal
        score += bool(up & top) - bool(down & top)
        yield score
        up, down = (up << 1 | whole) & full, (down << 1) & full
        vertical = equal | less
        more, less = down | (full & ~(vertical | up)), up & vertical


def splits_word(text: str, at: int) -> bool:
    """Whether a place lies inside a word.  Scripts without letter case may be written
    without spaces, so no place between two of their letters does."""
    def joins(c: str) -> bool:
        return c.isdigit() or c.lower() != c.upper()

    return 0 < at < len(text) and joins(text[at - 1]) and joins(text[at])


def edits_near(item: str, text: str, begin: int, errors: int) -> int | None:
    """Fewest edits, up to `errors`, between the item and whole words that start about `begin`."""
    if begin >= 0 and text.startswith(item, begin) and not splits_word(text, begin) and not splits_word(text, begin + len(item)):
        return 0
    if not errors:
        return None
    low, high = max(0, begin - errors), begin + len(item) + errors
    bound, best = min(end_distances(item, text[low:high])), errors + 1
    if bound > errors:
        return None
    for start in sorted(range(low, begin + errors + 1), key=lambda at: abs(at - begin)):
        if best > bound and not splits_word(text, start):
            ends = enumerate(end_distances(item, text[start:high], whole=True), start)
            best = min(best, min((edits for end, edits in ends if edits < best and not splits_word(text, end)), default=best))
    return best if best <= errors else None


class ItemFinder:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(i, t, int(len(t) * error_rate)) for i, t in ((i, normal(t)) for i, t in items) if t]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, errors) in enumerate(self.items):
            for p in range(errors + 1):
                start, end = p * len(text) // (errors + 1), (p + 1) * len(text) // (errors + 1)
                pieces.setdefault(text[start:end], []).append((k, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def found(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item id, edits, characters of the item) of every item in the text."""
        text, best, tried = normal(text), {}, set()
        for last, (length, places) in self.pieces.iter(text) if self.items and text else ():
            for k, offset in places:
                begin = last + 1 - length - offset
                if (k, begin) in tried or best.get(k) == 0:
                    continue
                tried.add((k, begin))
                _, item, errors = self.items[k]
                edits = edits_near(item, text, begin, errors)
                if edits is not None:
                    best[k] = min(edits, best.get(k, edits))
        return [(self.items[k][0], edits, len(self.items[k][1])) for k, edits in sorted(best.items())]


def contaminated(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """(doc_id, item_id, edits, item_chars) for every benchmark item found in a document."""
    spark = documents.sparkSession
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    passes = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([(r["item_id"], r["text"]) for r in rows])

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value, error_rate)
            for batch in batches:
                found = [(d, *f) for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                         for f in finder.found(t)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[k] for f in found], pa.int64()) for k in range(4)], ["doc_id", "item_id", "edits", "item_chars"])

        passes.append(texts.mapInArrow(search, "doc_id long, item_id long, edits long, item_chars long"))
    found = passes[0]
    for more in passes[1:]:
        found = found.union(more)
    return found
