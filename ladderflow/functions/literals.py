"""Helpers for rendering Python values as Spark SQL literals and identifiers."""

import json
from collections.abc import Iterable
from typing import Any


def sql_name(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Render text as an escaped string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_strings(values: Iterable[str]) -> str:
    """Render comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(sql_string, values))


def sql_double(number: float) -> str:
    """Render a double literal without loss of precision."""
    return f"double('{float(number)!r}')"


def sql_literal(value: Any, data_type: str) -> str:
    """Render nested lists and dicts as a single literal of the given type."""
    return f"from_json({sql_string(json.dumps(value))}, '{data_type}')"
