"""Helpers for safely quoting identifiers and literals in SQL strings.

Expressions are built as strings because a wide table needs thousands of them: a string takes one
JVM call per column, while ``Column`` arithmetic takes several calls per operator.
"""

import math
from collections.abc import Iterable
from numbers import Integral

# Escape "$" because Spark substitutes "${name}" variables in SQL strings before parsing.
_TEXT_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing spaces, dots and backticks."""
    # "$" cannot be escaped in identifiers, so split "${" with a variable that expands to nothing.
    return "`" + name.replace("`", "``").replace("${", "$${tabforge.nothing}{") + "`"


def literal(value: str | float | bool | None) -> str:
    """Format a Python value as a SQL literal, preserving full float precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.translate(_TEXT_ESCAPES) + "'"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, Integral):
        return f"({value}L)"
    return double(value)


def double(value: float | None) -> str:
    """Format a value as a double literal, including None, NaN and infinities."""
    if value is None:
        return "double(NULL)"
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def array(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def literal_at(values: Iterable, index_expr: str) -> str:
    """Look up one of the Python values by a 0-based index evaluated per row."""
    return f"{array(map(literal, values))}[{index_expr}]"


def is_in(expr: str, values: Iterable) -> str:
    """Build an IN predicate from Python values, or FALSE if there are none."""
    in_list = ", ".join(map(literal, values))
    return f"({expr} IN ({in_list}))" if in_list else "FALSE"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND, or return TRUE if there are none."""
    return _join_balanced(list(conditions), "AND", "TRUE")


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR, or return FALSE if there are none."""
    return _join_balanced(list(conditions), "OR", "FALSE")


def sum_of(terms: Iterable[str]) -> str:
    """Sum the terms, or return 0 if there are none."""
    return _join_balanced(list(terms), "+", "0")


def _join_balanced(terms: list[str], operator: str, identity: str) -> str:
    """Join terms as a balanced tree; a chain of hundreds would overflow the analyzer's stack."""
    if len(terms) < 2:
        return f"({terms[0]})" if terms else identity
    mid = len(terms) // 2
    left = _join_balanced(terms[:mid], operator, identity)
    right = _join_balanced(terms[mid:], operator, identity)
    return f"({left} {operator} {right})"
