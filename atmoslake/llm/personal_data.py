"""Personal data in running text, found through disguises and reported in place.

Plain identifiers are found in the text as it stands.  A chain of small
transducers then rewrites disguised text: look-alike letters and digits become
ASCII one for one, "(at)" and "dot" become "@" and ".", and runs of spelled
digits become figures.  Each rewrite remembers where its output came from, so
whatever is detected in the rewritten text is reported as a span of the
original.  Only text around a disguise can give such an extra span, and it is
dropped where plain ones already cover all of it.

Defined cases: a null text counts as empty and has no spans; positions count
code points, with the end exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind: string, start: int, end: int, plain: boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Look-alikes of ASCII characters: Cyrillic and Greek letters, and the full-width forms.
_ALIKE = dict(zip("аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅαοριντυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhlABEKMHOPCTXIJSaopivtuABEZHIKMNOPTYX", strict=True))
_TO_ASCII = str.maketrans(_ALIKE | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)})
_HAS_ALIKE = re.compile(f"[{''.join(_ALIKE)}\uff01-\uff5e]")

_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
           "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_SPELLED = rf"(?:{'|'.join(_DIGITS)})"
_AT = r"(?: ?[(\[{<] ?at ?[)\]}>] ?| at (?=[A-Za-z0-9-]+(?: dot | ?[(\[{<] ?dot ?[)\]}>] ?)))"
_DOT = r"(?: ?[(\[{<] ?dot ?[)\]}>] ?|(?<=[A-Za-z0-9]) dot (?=[A-Za-z0-9]))"
_DISGUISE = re.compile(rf"(?P<at>{_AT})|(?P<dot>{_DOT})|(?P<digits>\b(?ai:{_SPELLED}(?:[ -]{_SPELLED})+)\b)", re.IGNORECASE)
# Cheap signs of a disguise.  Two spelled digits in a row contain one of these.
_BRACKETED = re.compile(r"[(\[{<] ?(?:at|dot)")
_SIGNS = (" dot ", *(w for w in _DIGITS if w not in ("oh", "one")),
          *(f"{a}{gap}{b}" for a in ("oh", "one") for b in ("oh", "one") for gap in " -"))


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of identifiers in undisguised text, by kind and then position."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _NUMBERS.finditer(text):
        parts, start = m[0].split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in four):
                yield "ip", start, end
            start = end + 1
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()


def undisguised(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The rewritten text, and its rewritten parts as (start, end, source start, source end)."""
    plain = text if text.isascii() or not _HAS_ALIKE.search(text) else text.translate(_TO_ASCII)
    changed = [] if plain is text else [(i, i + 1, i, i + 1) for i, (a, b) in enumerate(zip(text, plain, strict=True)) if a != b]
    lower = plain.lower()
    if not _BRACKETED.search(lower) and not any(sign in lower for sign in _SIGNS):
        return plain, changed
    out, parts, done, length = [], [], 0, 0
    for m in _DISGUISE.finditer(plain):
        new = "@" if m["at"] else "." if m["dot"] else "".join(_DIGITS[w] for w in re.split("[ -]", m[0].lower()))
        out += [plain[done : m.start()], new]
        length += m.start() - done
        parts.append((length, length + len(new), *m.span()))
        length += len(new)
        done = m.end()
    shifted, k, shift = [], 0, 0
    for i, end, *_ in changed:
        while k < len(parts) and parts[k][3] <= i:
            shift = parts[k][1] - parts[k][3]
            k += 1
        if k == len(parts) or i < parts[k][2]:
            shifted.append((i + shift, end + shift, i, end))
    return "".join([*out, plain[done:]]), sorted(parts + shifted)


def _merged(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover together."""
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def personal_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """All spans as (kind, start, end, plain), by kind and then position."""
    found = [(*span, True) for span in identifiers(text)]
    clear, parts = undisguised(text)
    if parts:
        starts, ends = _merged([span[1:3] for span in found])
        part_starts, part_ends = [p[0] for p in parts], [p[1] for p in parts]
        for kind, start, end in identifiers(clear):
            inside = parts[bisect_right(part_ends, start) : bisect_left(part_starts, end)]
            if inside:
                # Between the rewritten parts the two texts differ only by a shift.
                first, last = inside[0], inside[-1]
                begin = first[2] if first[0] <= start else first[2] - (first[0] - start)
                stop = last[3] if last[1] >= end else last[3] + (end - last[1])
                k = bisect_right(starts, begin) - 1
                if k < 0 or ends[k] < stop:
                    found.append((kind, begin, stop, False))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(text: Column) -> Column:
    """All spans of personal data in a text column; `plain` marks those in undisguised text."""
    @F.arrow_udf(SPAN_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])
        rows = [[dict(zip(("kind", "start", "end", "plain"), s, strict=True)) for s in personal_spans(t or "")] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(kind))

    return find(text.cast("string"))
