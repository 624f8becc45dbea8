"""Parse and score SPDX licence expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``."""

import re
from dataclasses import dataclass

# How much each licence family restricts reuse, from 0 (unrestricted) to 1 (no permission granted).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "apache": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "mit": 0.1,
    "zlib": 0.1,
    "cc-by": 0.2,
    "epl": 0.4,
    "lgpl": 0.4,
    "mpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.9,
    "unknown": 0.9,
    "reserved": 1.0,
}
# A WITH exception grants additional rights, so the licence's restriction score is scaled by this factor.
EXCEPTION_FACTOR = 0.5

# SPDX identifier prefixes that differ from their family name.
_FAMILY_ALIASES = {"0bsd": "bsd", "cc0": "public-domain", "unlicense": "public-domain"}
_FAMILY = re.compile(
    f"({'|'.join(sorted([*RESTRICTION_SCORES, *_FAMILY_ALIASES], key=len, reverse=True))})(?![a-z])"
)
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


@dataclass(frozen=True)
class LicenseTerms:
    """The licence families in an expression and the score of the least restrictive way to comply with it."""

    families: frozenset[str]
    restriction: float


def evaluate_expression(text: str) -> LicenseTerms:
    """Evaluate the SPDX expression at the start of ``text``. Raises ValueError if it is missing or invalid."""
    stack: list[str | LicenseTerms] = []
    for token in to_postfix(text):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            if not (isinstance(left, str) and isinstance(right, str)):
                raise ValueError("WITH joins one licence and one exception.")
            stack.append(
                LicenseTerms(
                    _resolve_terms(left).families,
                    _resolve_terms(left).restriction * EXCEPTION_FACTOR,
                )
            )
        else:
            left = _resolve_terms(left)
            right = _resolve_terms(right)
            combine = min if token == "or" else max
            stack.append(
                LicenseTerms(
                    left.families | right.families,
                    combine(left.restriction, right.restriction),
                )
            )
    return _resolve_terms(stack.pop())


def to_postfix(text: str) -> list[str]:
    """Convert an expression to postfix notation with Dijkstra's shunting-yard algorithm.

    Parsing stops at the first input that cannot continue the expression.
    """
    output = []
    operator_stack = []
    expects_operand = True
    depth = 0
    text, position = text.lower(), 0
    while match := _TOKEN.match(text, position):
        token, position = match[1], match.end()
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
        raise ValueError("The licence expression is incomplete.")
    return output + operator_stack[::-1]


def _resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
    if isinstance(operand, LicenseTerms):
        return operand
    match = _FAMILY.match(operand)
    family = _FAMILY_ALIASES.get(match[1], match[1]) if match else "unknown"
    return LicenseTerms(frozenset([family]), RESTRICTION_SCORES[family])
