"""Helpers for aliasing SQL expressions and avoiding repeated evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for use in ``agg`` and ``select``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def latest(*columns: str) -> list[Column]:
    """Return aggregates that select each column's value from the message with the highest offset."""
    return named(**{column: f"max_by({column}, msg_offset)" for column in columns})


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so Spark evaluates it only once per row.

    The optimizer inlines a column's definition into every filter that references it, which would
    split a line or parse a JSON string several times. A generator prevents that inlining, and a
    single-element generator stays within the same whole-stage codegen loop.
    """
    return F.explode(F.array(expression))
