"""Language identification by rank-order profiles.

A profile lists n-grams of letters from most to least frequent.  A document's
own profile is compared with that of every language: an n-gram costs the
difference of its two ranks, or the length of the profile where the language
lacks it.  The language with the lowest total cost wins.

Profiles are learned from at most about `max_documents` different texts of a
language; copies of a text count once.

Defined cases: a text that is null or has no letter is `und` with score 0;
equal costs go to the language name that sorts first; with no language
learned, every text is `und`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmoslake.llm.staging import stored

PROFILE = 300
MAX_DOCUMENTS = 1_000
MAX_LANGUAGES = 1_000
_NO_LETTERS = re.compile(r"[\W\d_]+")
#: Characters counted at once, so that the working arrays of a very long text stay small.
_PIECE = 1 << 20


def letter_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of letters (a space bounds each word) as numbers, and their counts."""
    clean = f" {_NO_LETTERS.sub(' ', text.lower()).strip()} "
    if not any(map(str.isalpha, clean)):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = np.frombuffer(clean.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    found, counts = [], []
    for begin in range(0, len(points), _PIECE):
        one = points[begin : begin + _PIECE + 2]
        two = one[:-1] << 21 | one[1:]
        three = two[:-1] << 21 | one[2:]
        grams, n = np.unique(np.concatenate((one[: _PIECE][one[:_PIECE] != 32], two[:_PIECE], three[:_PIECE])), return_counts=True)
        found.append(grams)
        counts.append(n)
    if len(found) == 1:
        return found[0], counts[0]
    grams, at = np.unique(np.concatenate(found), return_inverse=True)
    return grams, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray, length: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams first; equal counts in the order of their numbers."""
    if len(grams) > 4 * length:
        floor = np.partition(counts, len(counts) - length)[len(counts) - length]
        grams, counts = grams[counts >= floor], counts[counts >= floor]
    return grams[np.lexsort((grams, -counts))][:length]


@dataclass(frozen=True)
class LanguageProfiles:
    """All n-grams of any profile in order, and per language the rank of each (its length where it lacks it)."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def _gram_counts(batches):
    for batch in batches:
        totals: dict[tuple[str, int], int] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            for gram, n in zip(*(x.tolist() for x in letter_grams(text or "")), strict=True):
                totals[lang, gram] = totals.get((lang, gram), 0) + n
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in totals], pa.string()), pa.array([k[1] for k in totals], pa.int64()), pa.array(totals.values(), pa.int64())],
            ["lang", "gram", "n"])


def fit_languages(documents: DataFrame, max_documents: int = MAX_DOCUMENTS, length: int = PROFILE) -> LanguageProfiles:
    """Profiles of every non-null `lang`, from a hashed choice of its different texts."""
    known = documents.where("lang is not null and text is not null").select("lang", F.col("text").cast("string").alias("text"))
    sizes = known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts")).limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different languages; is `lang` the right column?")
    if not sizes:
        return LanguageProfiles([], np.zeros(0, np.int64), np.zeros((0, 0), np.int32))
    shares = F.create_map(*(x for r in sizes for x in (F.lit(r["lang"]), F.lit(min(1.0, max_documents / r["texts"])))))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)).distinct()
    counts = stored(chosen.mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams")
    best = counts.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(F.struct(-F.col("n"), "gram"))), 1, length)["gram"].alias("grams"))
    rows = sorted((r["lang"], np.array(r["grams"], np.int64)) for r in best.collect())
    if not rows:
        return LanguageProfiles([], np.zeros(0, np.int64), np.zeros((0, 0), np.int32))
    grams = np.unique(np.concatenate([g for _, g in rows]))
    ranks = np.full((len(rows), len(grams)), length, np.int32)
    for i, (_, own) in enumerate(rows):
        ranks[i, np.searchsorted(grams, own)] = np.arange(len(own))
    return LanguageProfiles([lang for lang, _ in rows], grams, ranks)


def closest(text: str, profiles: LanguageProfiles, length: int = PROFILE) -> tuple[str, float]:
    """The closest language and how close it is: 1 for equal profiles, 0 for nothing in common."""
    own = ranked(*letter_grams(text), length)
    if not len(own) or not profiles.languages:
        return "und", 0.0
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    there = np.where(profiles.grams[at] == own, profiles.ranks[:, at], length)
    costs = np.where(there < length, np.abs(there - np.arange(len(own))), length).sum(axis=1)
    best = int(costs.argmin())
    return profiles.languages[best], 1 - float(costs[best]) / (length * len(own))


def language_of(text: Column, profiles: LanguageProfiles) -> Column:
    """A struct of the closest language (`lang`) and its `score` for a text column."""
    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [closest(t or "", profiles) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return predict(text.cast("string"))
