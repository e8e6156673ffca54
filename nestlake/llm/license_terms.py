"""Evaluate SPDX license expressions with the shunting-yard algorithm."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

# How much each license family restricts reuse, from 0 (unrestricted) to 1 (no reuse permitted).
RESTRICTION_SCORES = {
    **dict.fromkeys(("public-domain", "cc0", "unlicense", "0bsd"), 0.0),
    **dict.fromkeys(("mit", "isc", "bsd", "zlib", "bsl"), 0.1),
    **dict.fromkeys(("apache", "cc-by"), 0.2),
    **dict.fromkeys(("mpl", "epl", "cddl", "lgpl"), 0.4),
    **dict.fromkeys(("cc-by-sa", "gfdl"), 0.5),
    "gpl": 0.6,
    "agpl": 0.7,
    **dict.fromkeys(("cc-by-nc", "cc-by-nd"), 0.9),
    "all-rights-reserved": 1.0,
}
UNKNOWN_RESTRICTION_SCORE = 0.8

# Exceptions that allow linking, which lowers a strong copyleft license to the weak copyleft score.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)")
_VERSION_SUFFIX = re.compile(r"(\.0)?(\+|-only|-or-later)?\Z")
_CREATIVE_COMMONS_VERSION = re.compile(r"\A(cc0|cc-by(?:-nc|-nd|-sa)*)-\d.*")


@dataclass(frozen=True)
class LicenseTerms:
    """The ``labels`` in an expression and the ``restriction`` score of its most permissive licensing option."""

    labels: frozenset[str]
    restriction: float


def normalize_spdx_id(identifier: str) -> str:
    """Convert a lowercase SPDX id to a label, e.g. ``gpl-3.0-or-later`` to ``gpl-3`` or ``cc-by-4.0`` to ``cc-by``."""
    return _VERSION_SUFFIX.sub("", _CREATIVE_COMMONS_VERSION.sub(r"\1", identifier))


def get_restriction_score(label: str) -> float:
    """Return the restriction score of the most specific license family matching the label."""
    families = [
        family for family in RESTRICTION_SCORES if f"{label}-".startswith(f"{family}-")
    ]
    return (
        RESTRICTION_SCORES[max(families, key=len)]
        if families
        else UNKNOWN_RESTRICTION_SCORE
    )


def evaluate(text: bytes) -> LicenseTerms:
    """Evaluate the SPDX expression at the start of ``text``, raising ``ValueError`` if it is invalid.

    Operators are case-insensitive, with precedence ``WITH`` > ``AND`` > ``OR``. ``OR`` takes the lower restriction
    score and ``AND`` the higher. Parsing stops at the end of the line or at the first unexpected token.
    """
    labels, operands = set(), []
    for token in to_postfix(_tokens(text)):
        if token not in _PRECEDENCE:
            labels.add(label := normalize_spdx_id(token))
            operands.append((label, get_restriction_score(label)))
            continue
        (right_label, right_score), (left_label, left_score) = (
            operands.pop(),
            operands.pop(),
        )
        if token != "with":
            operands.append(
                (
                    None,
                    (
                        min(left_score, right_score)
                        if token == "or"
                        else max(left_score, right_score)
                    ),
                )
            )
        elif left_label and right_label:
            allows_linking = right_label.startswith(
                LINKING_EXCEPTIONS
            ) and left_label.startswith(("gpl", "agpl"))
            operands.append(
                (None, RESTRICTION_SCORES["lgpl"] if allows_linking else left_score)
            )
        else:
            raise ValueError("WITH joins one license and one exception")
    return LicenseTerms(frozenset(labels), operands[0][1])


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert an expression's lowercase tokens from infix to postfix order."""
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    for token in tokens:
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise ValueError("the license expression is incomplete")
    return output + operator_stack[::-1]


def _tokens(text: bytes) -> Iterator[str]:
    offset = 0
    while match := _TOKEN.match(text, offset):
        yield match[1].decode().lower()
        offset = match.end()
