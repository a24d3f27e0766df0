"""Plain-Python versions of the response rules, used to check the Spark jobs.

Written independently from the Spark code: bodies are decoded with the
standard ``json`` module and the rules are applied one response at a time.
Only meant for the small test tables.
"""

from __future__ import annotations

import json
import math
import re

NUMBER_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MISSING = object()


def _reject_constants(name):
    raise ValueError(name)


def decode(body):
    try:
        value = json.loads(body, parse_constant=_reject_constants)
    except (ValueError, TypeError):
        return MISSING
    return value if isinstance(value, dict) else MISSING


def get(obj, *path):
    for step in path:
        if isinstance(step, int):
            if not isinstance(obj, list) or len(obj) <= step:
                return MISSING
            obj = obj[step]
        else:
            if not isinstance(obj, dict) or step not in obj:
                return MISSING
            obj = obj[step]
    return obj


def number(value):
    """(ok, float or None)."""
    if value is None:
        return True, None
    if isinstance(value, bool):
        return False, None
    if isinstance(value, (int, float)):
        return True, float(value)
    if isinstance(value, str) and NUMBER_TEXT.match(value):
        return True, float(value)
    return False, None


def half_away(x):
    if x is None:
        return None
    from decimal import ROUND_HALF_UP, Decimal
    return int(Decimal(repr(x)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def fits(x):
    return x is None or -2**31 <= x <= 2**31 - 1


def text(value):
    if value is None:
        return True, None
    if isinstance(value, str):
        return True, value
    return False, None


def message(payload):
    if "message" not in payload:
        return "Unknown error"
    msg = payload["message"]
    if isinstance(msg, str):
        return msg
    return json.dumps(msg, separators=(",", ":"))


def classify(feed, city, status, body):
    """Returns ("stored", values) or ("rejected", (stage, reason))."""
    if status is None or body is None:
        return "rejected", ("transport", "no response")
    payload = decode(body)
    if payload is MISSING:
        return "rejected", ("decode", "not a JSON object")
    gate_key = "main" if feed == "weather" else "data"
    if status != 200 or gate_key not in payload:
        return "rejected", ("gate", message(payload))
    if feed == "weather":
        leaves = [get(payload, "main", "temp"), get(payload, "main", "humidity"),
                  get(payload, "main", "pressure"), get(payload, "weather", 0, "description")]
    else:
        leaves = [get(payload, "data", "current", "pollution", "aqius"),
                  get(payload, "data", "current", "pollution", "mainus")]
    if any(v is MISSING for v in leaves):
        return "rejected", ("shape", "missing field")
    bad = ("rejected", ("type", "bad value"))
    if len(city) > 50:
        return bad
    if feed == "weather":
        ok_t, temp = number(leaves[0])
        ok_h, hum = number(leaves[1])
        ok_p, pres = number(leaves[2])
        ok_d, desc = text(leaves[3])
        if not (ok_t and ok_h and ok_p and ok_d):
            return bad
        if (hum is not None and not math.isfinite(hum)) or (pres is not None and not math.isfinite(pres)):
            return bad
        hum, pres = half_away(hum), half_away(pres)
        if not (fits(hum) and fits(pres)) or (desc is not None and len(desc) > 255):
            return bad
        return "stored", (temp, hum, pres, desc)
    ok_a, aqius = number(leaves[0])
    ok_m, pol = text(leaves[1])
    if not (ok_a and ok_m) or (aqius is not None and not math.isfinite(aqius)):
        return bad
    aqi = half_away(aqius)
    if not fits(aqi) or (pol is not None and len(pol) > 50):
        return bad
    return "stored", (aqi, pol, aqius)


def first_landed(rows):
    """rows: dicts of the responses table; one per request_id, earliest landed_at."""
    best = {}
    for row in rows:
        key = row["request_id"]
        if key not in best or row["landed_at"] < best[key]["landed_at"]:
            best[key] = row
    return list(best.values())
