"""Names, constants and parameter lists as expressions."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _()=.+-]*")


def quoted(name: str) -> str:
    """SQL for the column with exactly this name, even if the name holds dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """The column with exactly this name."""
    return F.col(quoted(name))


def sql_literal(value: str | float) -> str:
    """SQL for a text or a double. Unusual text is given as bytes, which no parser setting can misread."""
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def sql_list(values: Iterable[str | float]) -> str:
    """Literals separated by commas, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(sql_literal, values))


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Each SQL expression as a column under its name."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def array_literal(items: Iterable[object], element_type: str) -> Column:
    """A constant array of numbers, text, lists or dicts.

    It crosses to the JVM in one call and folds to one constant, where ``lit`` would build an
    expression per element. Exploding it pairs rows with parameters without any join.
    """
    return F.from_json(F.lit(json.dumps(list(items))), f"array<{element_type}>")


def double_array(numbers: Iterable[float]) -> Column:
    """A constant array of doubles that is known to hold no null, as quantile sketches require."""
    return F.expr(f"array({sql_list(numbers)})")


def struct_array(records: Iterable[Mapping[str, str]]) -> Column:
    """An array with a struct per record of SQL fields. With ``inline``, one wide aggregation yields many rows."""
    structs = (
        ", ".join(f"{sql} AS {quoted(name)}" for name, sql in record.items())
        for record in records
    )
    return F.expr(f"array({', '.join(f'struct({fields})' for fields in structs)})")


def unpivot_expressions(values: Mapping[str, str], name: str, value: str) -> Column:
    """A generator of one (name, value) row per SQL expression. The expressions must share a type."""
    cells = ", ".join(f"{sql_literal(label)}, {sql}" for label, sql in values.items())
    return F.expr(f"stack({len(values)}, {cells}) AS ({name}, {value})")
