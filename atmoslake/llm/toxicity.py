"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word's character n-grams (with its outer spaces) each own a small vector.  A
document is the average of the vectors of all its n-grams, and a linear
softmax reads its label from that average.  Vectors and softmax are trained
together.  A misspelt insult never seen in training still shares most of its
n-grams with the spellings that were.

Training takes at most `max_documents` labelled documents and `MAX_CHARS`
characters of them, chosen by a hash of their id; scoring reads every text whole.  Because the model is linear, each
n-gram bucket's pull on the label is one number once training is done, so that
a task holds one small table and adds up looked-up numbers.

Defined cases: a null or empty text has no n-grams and gets the score of the
bias alone; labels that are null are not learned from; if all labels agree,
every score leans to that label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmoslake.llm.staging import stored
from atmoslake.llm.textarrays import lower_ascii, random_words, text_blocks

GRAM_BYTES = (3, 4, 5)
BUCKET_BITS = 17
DIMENSIONS = 4
#: Documents and characters that training may take, at about 8 bytes of memory per character.
MAX_DOCUMENTS = 8_000
MAX_CHARS = 32_000_000
#: Bits of a packed number that hold how often a text has an n-gram.
COUNT_BITS = 32 - BUCKET_BITS
THRESHOLD = 0.7
#: Averages of thousands of n-grams are small; this brings them to the size of one word's share.
_SCALE = 100.0


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the buckets of all n-grams in order, and where each text's begin."""
    data = lower_ascii(data)
    space = data <= 0x20
    data = np.where(space, np.uint8(0x20), data).astype(np.uint32)
    spaces = np.concatenate(([0], np.cumsum(space, dtype=np.int32)))
    for n in GRAM_BYTES:
        count = len(data) - n + 1
        if count <= 0:
            yield np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
            continue
        factors = (random_words(n, 10 + n) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        hashes = np.zeros(count, np.uint32)
        for k in range(n):
            hashes += data[k : k + count] * factors[k]
        hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
        whole = spaces[n - 1 : n - 1 + count] == spaces[1 : 1 + count]
        for end in offsets[1:-1]:
            whole[max(0, end - n + 1) : end] = False
        before = np.concatenate(([0], np.cumsum(whole)))
        yield hashes[whole], before[np.minimum(offsets, count)]


def _bags(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, its distinct buckets and their counts, packed into one number each."""
    for first, end, data, offsets in text_blocks(texts):
        found = list(gram_buckets(data, offsets))
        for i in range(end - first):
            own, counts = np.unique(np.concatenate([b[e[i] : e[i + 1]] for b, e in found]), return_counts=True)
            full = (1 << COUNT_BITS) - 1
            if len(counts) and counts.max() > full:  # a count that doesn't fit is spread over several numbers
                times = -(-counts // full)
                last = np.cumsum(times) - 1
                own, rest = np.repeat(own, times), counts - (times - 1) * full
                counts = np.full(len(own), full)
                counts[last] = rest
            yield own.astype(np.uint32) << np.uint32(COUNT_BITS) | counts.astype(np.uint32)


def _opened(bag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a packed text, and their shares of its n-grams."""
    counts = bag & np.uint32((1 << COUNT_BITS) - 1)
    return (bag >> np.uint32(COUNT_BITS)).astype(np.int32), (_SCALE * counts / max(1, int(counts.sum()))).astype(np.float32)


def train(texts: pa.Array, labels: np.ndarray, steps: int = 500, rate: float = 0.02, batch: int = 96,
          decay: float = 3e-4) -> tuple[np.ndarray, float]:
    """(pull of every bucket towards label 1, bias), from embeddings and softmax trained jointly."""
    bags = list(_bags(texts))
    random = np.random.default_rng(7)
    size = 1 << BUCKET_BITS
    vectors = random.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32)
    documents_with = np.zeros(size, np.int32)
    for bag in bags:
        documents_with[bag >> np.uint32(COUNT_BITS)] += 1
    vectors[documents_with < 2] = 0
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = np.log(np.array([1 - share, share], np.float32))
    state = {name: [np.zeros_like(x), np.zeros_like(x)] for name, x in (("v", vectors), ("s", softmax), ("b", bias))}

    def adam(name: str, value: np.ndarray, slope: np.ndarray) -> None:
        mean, square = state[name]
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope * slope - square)
        value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)

    for step in range(1, steps + 1 if len(labels) else 1):
        docs = random.integers(0, len(labels), batch)
        own, part = (np.concatenate(side) for side in zip(*(_opened(bags[d]) for d in docs), strict=True))
        owner = np.repeat(np.arange(len(docs)), [len(bags[d]) for d in docs])
        held = vectors[own] * part[:, None]
        average = np.stack([np.bincount(owner, held[:, k], len(docs)) for k in range(DIMENSIONS)], 1).astype(np.float32)
        logits = average @ softmax + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        chance[np.arange(len(docs)), labels[docs].astype(int)] -= 1
        chance /= len(docs)
        back = (chance @ softmax.T)[owner] * part[:, None]
        slope = np.stack([np.bincount(own, back[:, k], size) for k in range(DIMENSIONS)], 1).astype(np.float32)
        adam("v", vectors, slope + decay * vectors)
        adam("s", softmax, average.T @ chance + decay * softmax)
        adam("b", bias, chance.sum(0))
    return (vectors @ (softmax[:, 1] - softmax[:, 0]) * _SCALE).astype(np.float32), float(bias[1] - bias[0])


def chances(texts: pa.Array, pulls: np.ndarray, bias: float) -> np.ndarray:
    """Per text, the softmax's chance of label 1."""
    scores = np.zeros(len(texts))
    for first, end, data, offsets in text_blocks(texts):
        total, count = np.zeros(end - first), np.zeros(end - first)
        for buckets, edges in gram_buckets(data, offsets):
            sums = np.concatenate(([0.0], np.cumsum(pulls[buckets], dtype=np.float64)))
            total += sums[edges[1:]] - sums[edges[:-1]]
            count += np.diff(edges)
        scores[first:end] = total / np.maximum(count, 1)
    return 1 / (1 + np.exp(-np.clip(scores + bias, -50, 50)))


@dataclass(frozen=True)
class ToxicityModel:
    """Every bucket's pull towards label 1, and the bias."""

    pulls: np.ndarray
    bias: float


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS) -> ToxicityModel:
    """Train on documents whose doc_id has a 0/1 `toxic` label, within the bounds above."""
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = min(1.0, max_documents / max(1, known.count()))
    chosen = stored(known.where(place < share), "labels")
    rows = stored(documents.select("doc_id", F.col("text").cast("string").alias("text")).where(f"text is null or length(text) <= {MAX_CHARS}")
                  .join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    taken = rows.where(place < share * min(1.0, MAX_CHARS / max(1, chars))).toArrow().combine_chunks().sort_by("doc_id")
    return ToxicityModel(*train(taken.column("text").combine_chunks(), taken.column("toxic").to_numpy()))


def fit_threshold(documents: DataFrame, labels: DataFrame, model: ToxicityModel) -> float:
    """The score that best separates labelled documents, which the model should not have learned from.

    It is the one with the largest difference between the share of toxic
    documents that reach it and that of the others, in steps of 0.01.  Without
    labels of both kinds it is `THRESHOLD`.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    scores = documents.join(known, "doc_id").select("toxic", F.floor(toxicity_score(F.col("text"), model) * 100).cast("int").alias("step"))
    counts = np.zeros((2, 101))
    for toxic, step, count in scores.groupBy("toxic", "step").count().collect():
        counts[toxic, step] = count
    if not counts.sum(axis=1).all():
        return THRESHOLD
    reached = counts[:, ::-1].cumsum(axis=1)[:, ::-1] / counts.sum(axis=1, keepdims=True)
    best = reached[1] - reached[0]
    # Of equally good steps, the middle one leaves room on both sides.
    return float(np.median(np.flatnonzero(best > best.max() - 1e-9)) / 100)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The chance, from 0 to 1, that the label of a text is 1."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(chances(texts, model.pulls, model.bias))

    return score(text.cast("string"))
