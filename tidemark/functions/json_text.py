"""JSON values of any depth and numbers of any size, read and written as text.

Python's own parser is fast but gives up on deep nesting and on very long numbers. Such bodies
are valid, so they are read again by a parser that keeps its own stack, and written by a writer
that does. Numbers that Python cannot hold stay text.
"""

from __future__ import annotations

import json
import re
import sys
from decimal import Decimal
from json.decoder import scanstring
from json.encoder import encode_basestring, encode_basestring_ascii

from pyspark import cloudpickle

SURROGATE = re.compile("[\ud800-\udfff]")
SPACE = re.compile(r"[ \t\n\r]*")
SCALAR = re.compile(r"(null|true|false)|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)")
WORDS = {"null": None, "true": True, "false": False}
PARTS = re.compile(r"(-?)([0-9]*)\.?([0-9]*)(?:[eE]([-+]?)0*([0-9]*))?")
# A number that needs more zeros than this to be written out keeps an exponent.
MOST_ZEROS = 400

# Functions that run in Python workers use this module; ship it by value (see fingerprint.py).
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Number(str):
    """A number as it stands in the text."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse_json(text: str):
    """The value of a JSON text; ValueError if it is not JSON. Of repeated object keys the last counts."""
    try:
        return json.loads(text, parse_float=Decimal, parse_constant=_reject_constant)
    except (ValueError, ArithmeticError, RecursionError):
        return _parse_deep(text)


def json_object(text) -> dict | None:
    """The value of a text that is one JSON object, else None."""
    if not isinstance(text, str):
        return None
    try:
        value = parse_json(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _parse_deep(text: str):
    skip = lambda at: SPACE.match(text, at).end()

    def key(at: int) -> tuple[str, int]:
        if text[at : at + 1] != '"':
            raise ValueError("expected a key")
        name, at = scanstring(text, at + 1, True)
        at = skip(at)
        if text[at : at + 1] != ":":
            raise ValueError("expected a colon")
        return name, skip(at + 1)

    # Containers that are still open, each with the key that its next value belongs to.
    outer: list = []
    stack, at = [(outer, None)], skip(0)
    while True:
        sign = text[at : at + 1]
        opened = None
        if sign == '"':
            value, at = scanstring(text, at + 1, True)
        elif sign == "{" or sign == "[":
            value = opened = {} if sign == "{" else []
            at += 1
        else:
            found = SCALAR.match(text, at)
            if not found:
                raise ValueError("expected a value")
            value, at = WORDS[found[1]] if found[1] else Number(found[2]), found.end()
        holder, name = stack[-1]
        if isinstance(holder, dict):
            holder[name] = value
        else:
            holder.append(value)
        at = skip(at)
        if opened is not None:
            stack.append((opened, None))
            if text[at : at + 1] != ("}" if sign == "{" else "]"):
                if sign == "{":
                    name, at = key(at)
                    stack[-1] = (opened, name)
                continue
        # A value is complete: close containers until one goes on.
        while len(stack) > 1:
            holder = stack[-1][0]
            sign = text[at : at + 1]
            at = skip(at + 1)
            if sign == ",":
                if isinstance(holder, dict):
                    name, at = key(at)
                    stack[-1] = (holder, name)
                break
            if sign != ("}" if isinstance(holder, dict) else "]"):
                raise ValueError("expected a comma or an end")
            stack.pop()
        else:
            if at != len(text):
                raise ValueError("text after the value")
            return outer[0]


def quoted(text: str) -> str:
    """A JSON string; half of a surrogate pair, which UTF-8 cannot hold, stays an escape."""
    out = encode_basestring(text)
    if out.isascii() or not SURROGATE.search(out):
        return out
    return SURROGATE.sub(lambda half: encode_basestring_ascii(half[0])[1:-1], out)


def number_text(text: str) -> str:
    """One text for all ways to write a number: no needless zeros, an exponent only where it saves many."""
    sign, whole, fraction, exponent_sign, exponent = PARTS.fullmatch(text).groups()
    digits = (whole + fraction).lstrip("0")
    kept = digits.rstrip("0")
    if not kept:
        return "0"
    if exponent and len(exponent) > 4000:
        # Beyond any arithmetic: such a number is compared as it is written.
        return text
    power = int((exponent_sign or "") + (exponent or "0")) - len(fraction) + len(digits) - len(kept)
    if 0 <= power <= MOST_ZEROS:
        return sign + kept + "0" * power
    if power < 0 and -power - len(kept) <= MOST_ZEROS:
        kept = kept.rjust(1 - power, "0")
        return f"{sign}{kept[:power]}.{kept[power:]}"
    return f"{sign}{kept}E{power}"


def _scalar(value, canonical: bool) -> str:
    kind = type(value)
    if kind is str:
        return quoted(value)
    if value is None:
        return "null"
    if kind is bool:
        return "true" if value else "false"
    text = str(value)
    short = len(text) <= MOST_ZEROS
    if not canonical or (kind is int and short):
        return text
    if kind is Decimal and short and "E" not in text and "." in text:
        text = text.rstrip("0").rstrip(".")
        return "0" if text == "-0" else text
    return number_text(text)


def _write(value, canonical: bool) -> str:
    kind = type(value)
    if kind is dict:
        items = sorted(value.items()) if canonical else value.items()
        return "{" + ",".join([quoted(k) + ":" + _write(v, canonical) for k, v in items]) + "}"
    if kind is list:
        parts = [_write(v, canonical) for v in value]
        if canonical:
            parts.sort()
        return "[" + ",".join(parts) + "]"
    return _scalar(value, canonical)


def _write_deep(value, canonical: bool) -> str:
    """``_write`` with its own stack: a container is written once all of its parts are."""
    results: list[list[str]] = [[]]
    todo = [(value, "", False)]
    while todo:
        value, prefix, complete = todo.pop()
        if complete:
            parts = results.pop()
            if isinstance(value, dict):
                results[-1].append(prefix + "{" + ",".join(parts) + "}")
            else:
                results[-1].append(prefix + "[" + ",".join(sorted(parts) if canonical else parts) + "]")
        elif isinstance(value, (dict, list)):
            todo.append((value, prefix, True))
            results.append([])
            if isinstance(value, dict):
                inner = [(v, quoted(k) + ":", False) for k, v in (sorted(value.items(), key=lambda item: item[0]) if canonical else value.items())]
            else:
                inner = [(v, "", False) for v in value]
            todo += reversed(inner)
        else:
            results[-1].append(prefix + _scalar(value, canonical))
    return results[0][0]


def write_json(value, canonical: bool) -> str:
    """JSON text of a parsed value; canonical mode sorts keys and elements and writes numbers by value."""
    try:
        return _write(value, canonical)
    except RecursionError:
        return _write_deep(value, canonical)
