"""A plain-Python statement of the payload decoding rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

SKIP = object()
FIELDS = ["task_no", "status", "operator", "department", "active", "change_dt"]
TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})")


def _number(v):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    try:
        d = Decimal(str(v).strip()) if isinstance(v, str) else Decimal(repr(v) if isinstance(v, float) else v)
    except InvalidOperation:
        return None
    return d if d.is_finite() else None


def _whole(v, lo, hi):
    d = _number(v)
    if d is None:
        return None
    n = int(d)  # truncates toward zero
    return n if lo <= n <= hi else None


def _active(v):
    if isinstance(v, bool):
        return v
    if v == "true":
        return True
    if v == "false":
        return False
    d = _number(v)
    return None if d is None else d != 0


class Written(float):
    """A number with a fraction or an exponent that remembers how it is written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, Written):
        return v.text
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    return None


def parse_time(v):
    if not isinstance(v, str):
        return None
    m = TIME.fullmatch(v.strip(" "))
    if not m:
        return None
    try:
        return dt.datetime(*(int(g) for g in m.groups()))
    except ValueError:
        return None


def load(value: bytes | None):
    """The payload's top-level object, SKIP for the literal null, None when not parsed."""
    if value is None:
        return None
    if bytes(value) == b"null":
        return SKIP
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    text = text.lstrip(" \t\r\n")
    if not text.startswith("{"):
        return None
    try:
        obj, _ = json.JSONDecoder(parse_float=Written).raw_decode(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def decode(value: bytes | None):
    """(parsed, task_no, status, operator, department, active, change_dt) or SKIP."""
    obj = load(value)
    if obj is SKIP:
        return SKIP
    if obj is None:
        return (False, None, None, None, None, None, None)
    return (True, _text(obj.get("taskNo")), _whole(obj.get("status"), -128, 127), _text(obj.get("operator")),
            _whole(obj.get("department"), -2**31, 2**31 - 1), _active(obj.get("active")),
            parse_time(obj.get("changeDt")))


def reason(decoded) -> str | None:
    parsed, _, status, _, department, active, change_dt = decoded
    if not parsed:
        return "malformed"
    if change_dt is None:
        return "change_dt"
    if active is None:
        return "active"
    if status is None:
        return "status"
    if department is None:
        return "department"
    return None
