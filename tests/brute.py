"""Plain-Python statements of the rules, used as brute-force checks."""

from __future__ import annotations

import json
import math

STRING_FIELDS = ("playerId", "timestamp", "gameTitle", "character", "zone", "eventType")
INTEGER_FIELDS = ("ringsCollected", "currentScore")
REQUIRED = ("playerId", "timestamp", "eventType")


def _no_constants(name):
    raise ValueError(name)


def loads_strict(text):
    """json.loads without NaN/Infinity; raises on anything but one JSON value."""
    return json.loads(text, parse_constant=_no_constants)


def reject_reason(body):
    try:
        obj = loads_strict(body)
    except (ValueError, TypeError, RecursionError):
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if any(f not in obj for f in REQUIRED):
        return "required"
    for f in STRING_FIELDS:
        if f in obj and not isinstance(obj[f], str):
            return "type"
    for f in INTEGER_FIELDS:
        if f in obj:
            x = obj[f]
            if isinstance(x, bool) or not isinstance(x, (int, float)):
                return "type"
            if isinstance(x, float) and (not math.isfinite(x) or not x.is_integer()):
                return "type"
    for f in INTEGER_FIELDS:
        if f in obj and obj[f] < 0:
            return "minimum"
    return None


class Written(float):
    """A JSON number with a fraction or exponent that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


JSON_SPACE = " \t\n\r"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
EVENT_FIELDS = ("playerId", "timestamp", "gameTitle", "character", "zone", "ringsCollected", "currentScore",
                "eventType")


def first_object(text):
    """The first JSON value of text when it is an object (trailing text ignored), else None."""
    if text is None:
        return None
    try:
        obj, _ = json.JSONDecoder(parse_constant=_no_constants, parse_float=Written).raw_decode(text.lstrip(JSON_SPACE))
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, Written):
        return v.text
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return json.dumps(v)


def _as_int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if INT_MIN <= v <= INT_MAX else None


def typed_event(obj):
    """The eight typed fields parsed from an object under the ingest's rules."""
    return tuple(_as_int(obj.get(f)) if f in INTEGER_FIELDS else _as_text(obj.get(f)) for f in EVENT_FIELDS)


def parse_value(text):
    """Typed event of a log value or archive line, or None when the ingest drops it."""
    obj = first_object(text)
    if obj is None:
        return None
    ev = typed_event(obj)
    if ev[0] is None or ev[7] is None:
        return None
    return ev


def drop_reason(text):
    obj = first_object(text)
    if obj is None:
        return "not_object"
    if obj.get("playerId") is None:
        return "missing_player"
    if obj.get("eventType") is None:
        return "missing_event_type"
    return None
