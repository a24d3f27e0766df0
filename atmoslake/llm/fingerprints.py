"""Order MinHash fingerprints, sensitive to the order of a text and not only to its words.

Every run of two words is numbered by its occurrence in the text, so that
repeats count.  For each coordinate, the numbered runs with the two smallest
hashes are chosen, put back in the order of the text, and hashed together.
Two texts agree in a coordinate only if they share these runs in this order,
so agreement falls with edit distance and with moved passages.

One hash serves all coordinates: coordinate j orders the runs by how far their
hash lies above the j-th of evenly spread points on the circle of hashes.  The
runs are therefore sorted once, and a coordinate reads its two from there.

All work is done by built-in functions on the arrays of one row; nothing is
shuffled.  Defined cases: a null text counts as empty; an empty or blank text
has the fingerprint of zeros; a text of one word has that word as its run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmoslake.llm.staging import unused_name

COORDINATES = 32
_HEX = 8


def with_fingerprint(documents: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """The documents with a hexadecimal fingerprint of a text column, 8 digits per coordinate."""
    runs, order, starts, circle = (unused_name([*documents.columns, name], c) for c in ("runs", "order", "starts", "circle"))
    words = F.filter(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # Each run as (hash, position), equal runs side by side in the order of the text.
    step = documents.withColumn(runs, F.transform(words, lambda w: F.xxhash64(w)))
    step = step.withColumn(order, F.array_sort(F.transform(
        F.slice(runs, F.lit(1), F.greatest(F.size(runs) - 1, F.least(F.size(runs), F.lit(1)))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(runs, i + 1)).alias("run"), i.alias("at")))))
    step = step.withColumn(starts, F.filter(
        F.transform(order, lambda x, i: F.when((i == 0) | (F.get(order, i - 1)["run"] != x["run"]), i).otherwise(-1)), lambda i: i >= 0))
    # Occurrence numbers: the distance from the first run of the same hash.
    numbered = F.flatten(F.transform(starts, lambda s, k: F.transform(
        F.slice(order, s + 1, F.coalesce(F.get(starts, k + 1), F.size(order)) - s),
        lambda x, n: F.struct(F.xxhash64(x["run"], n).alias("lot"), x["at"].alias("at"), x["run"].alias("run")))))
    # The evenly spread points are sorted in among the runs to find where each falls.
    points = F.array(*(F.struct(F.lit(-(1 << 63) + j * (1 << 64) // COORDINATES).cast("long").alias("lot"),
                                F.lit(-1).alias("at"), F.lit(0).cast("long").alias("run")) for j in range(COORDINATES)))
    step = step.withColumn(circle, F.array_sort(F.concat(numbered, points)))
    marks = F.filter(F.transform(circle, lambda x, i: F.when(x["at"] < 0, i).otherwise(-1)), lambda i: i >= 0)
    step = step.withColumn(starts, marks).withColumn(runs, F.filter(circle, lambda x: x["at"] >= 0))

    def coordinate(mark: Column, j: Column) -> Column:
        first, second = (F.get(runs, (mark - j + k) % F.size(runs)) for k in (0, 1))
        ordered = F.when(first["at"] <= second["at"], F.xxhash64(first["run"], second["run"])).otherwise(F.xxhash64(second["run"], first["run"]))
        return F.lpad(F.lower(F.hex(F.pmod(ordered, F.lit(1 << 4 * _HEX)))), _HEX, "0")

    digits = F.when(F.size(runs) > 0, F.array_join(F.transform(starts, coordinate), "")).otherwise("0" * _HEX * COORDINATES)
    return step.withColumn(name, digits).drop(runs, order, starts, circle)


def likeness(a: Column, b: Column) -> Column:
    """Share of coordinates in which two fingerprints agree; null if either is null."""
    def part(x: Column, j: int) -> Column:
        return F.substring(x, 1 + j * _HEX, _HEX)

    return sum(((part(a, j) == part(b, j)).cast("int") for j in range(COORDINATES)), F.lit(0)) / F.lit(float(COORDINATES))
