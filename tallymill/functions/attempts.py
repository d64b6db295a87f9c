"""Row-level error handling for arbitrary SQL expressions, without changing the session configuration.

Spark provides ``try_`` variants of only some functions. However, ``try_add`` on a date returns null on any error in its
arguments, so it can guard other expressions too. The enclosing lambda stops Spark from hoisting subexpressions out of
the ``try_add`` call.
"""

from __future__ import annotations


def raises_error(*expressions: str) -> str:
    """Build a SQL predicate that is true if any expression raises, e.g. division by zero or a bad cast in ANSI mode."""
    try_expr = (
        f"try_add(date'1970-01-01', if(_trying, hash({', '.join(expressions)}) % 2, 0))"
    )
    return f"exists(array(true), _trying -> {try_expr} IS NULL)"


def try_or_null(expression: str) -> str:
    """Wrap a SQL expression so that it returns null for rows where it raises an error."""
    return f"transform(array({raises_error(expression)}), _failed -> if(_failed, null, {expression}))[0]"
