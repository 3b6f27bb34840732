"""Optimizer barriers that stop Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, transform


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so it is evaluated once per row. The result must be used as a top-level column.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference. Spark cannot inline
    a generator, so the value is passed through one that yields a single row.
    """
    return explode(array(value))


def evaluate_fields_once(struct: Column) -> Column:
    """Like ``evaluate_once``, but expand the struct into one column per field."""
    return inline(array(struct))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` as one expression, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]
