"""Column expression helpers that avoid re-evaluating expensive expressions."""

import json
import sys
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it.

    Spark does not eliminate common subexpressions across lambdas or `when` branches.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` as a top-level column that downstream filters read without recomputing it.

    Predicate pushdown inlines a projected expression into every filter on it, but stops at a
    generator.
    """
    return F.explode(F.array(value))


def expand_with_pushdown_barrier(struct: Column) -> Column:
    """Like `with_pushdown_barrier`, but expand a struct into one top-level column per field."""
    return F.inline(F.array(struct))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dict, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def is_one_of(column: str, values: Sequence[str | int]) -> Column:
    """Like `isin`, but with a single JVM call instead of several per value."""

    def to_sql_literal(value: str | int) -> str:
        if not isinstance(value, str):
            return f"{value:d}L"
        return f"'{value}'" if value.isalnum() else f"string(X'{value.encode().hex()}')"

    in_list = ", ".join(map(to_sql_literal, values))
    return F.expr(f"`{column}` IN ({in_list})") if values else F.lit(False)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
