"""Strict JSON parser with no limit on nesting depth or on the length of keys, strings and numbers."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_CLOSING_BRACKETS = {dict: "}", list: "]"}


def parse(text: str, parse_float: Callable[[str], Any] | None = None) -> Any:
    """Parse a single JSON value. Raise ``ValueError`` if and only if the text is not valid JSON."""
    decoder = json.JSONDecoder(parse_float=parse_float, parse_constant=_reject_constant)
    try:
        return decoder.decode(text)
    except RecursionError:
        return _parse_iteratively(text, decoder)


def raise_interpreter_limits() -> None:
    """Lift this worker's integer conversion and recursion limits. Pure Python calls don't consume the C stack."""
    sys.set_int_max_str_digits(0)
    sys.setrecursionlimit(1 << 30)


def _parse_iteratively(text: str, decoder: json.JSONDecoder) -> Any:
    """Parse containers with an explicit stack instead of recursion, delegating only scalars to ``decoder``."""
    root, pos = [], 0
    stack = [root]

    def consume(token: str) -> bool:
        nonlocal pos
        pos = _WHITESPACE.match(text, pos).end()
        matched = text.startswith(token, pos)
        pos += matched
        return matched

    while True:
        parent, key = stack[-1], None
        if type(parent) is dict:
            if consume('"'):
                key, pos = decoder.raw_decode(text, pos - 1)
            if key is None or not consume(":"):
                raise ValueError(f"expected a key and a colon at {pos}")
        container_type = dict if consume("{") else list if consume("[") else None
        value, pos = (
            (container_type(), pos) if container_type else decoder.raw_decode(text, pos)
        )
        if key is None:
            parent.append(value)
        else:
            parent[key] = value
        if container_type and not consume(_CLOSING_BRACKETS[container_type]):
            stack.append(value)
            continue
        while len(stack) > 1 and not consume(","):
            if not consume(_CLOSING_BRACKETS[type(stack.pop())]):
                raise ValueError(f"expected a comma or a closing bracket at {pos}")
        if len(stack) == 1:
            if not _WHITESPACE.fullmatch(text, pos):
                raise ValueError(f"expected the end at {pos}")
            return root[0]


def _reject_constant(word: str) -> None:
    raise ValueError(f"{word} is not a JSON value")
