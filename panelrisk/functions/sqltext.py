"""Helpers for rendering identifiers and numeric literals as Spark SQL.

Expressions with many terms are passed to Spark as a single SQL string, because building them from
``Column`` operators takes several JVM calls per term.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Render ``value`` as a SQL double with no loss of precision."""
    return f"double('{float(value)!r}')"


def weighted_sum(weights: Iterable[float], terms: Iterable[str]) -> str:
    """Build a SQL expression for the weighted sum of ``terms``, omitting terms with zero weight."""
    products = [
        f"{double(weight)} * {term}"
        for weight, term in zip(weights, terms, strict=True)
        if weight
    ]
    return f"({' + '.join(products) or double(0)})"
