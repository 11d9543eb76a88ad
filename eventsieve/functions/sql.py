"""Small helpers for writing Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Parse SQL expressions, as ``selectExpr`` does, for methods that take ``Column`` arguments."""
    return [F.expr(text) for text in expressions]


def quote(text: str) -> str:
    """Escape ``text`` as a SQL string literal. Intended for the library's own patterns and messages."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, candidates: Iterable[str]) -> str:
    """Check whether ``value`` equals one of the strings in ``candidates``."""
    return f"({value} IN ({', '.join(map(quote, candidates))}))"


def let(result: str, **bindings: str) -> str:
    """Bind names for use in ``result``, evaluating each binding once. Later bindings may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result
