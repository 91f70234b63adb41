"""Array maths on logits and tensors, kept inside Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def broadcast_scalar(values: Column, scalar: Column) -> Column:
    """``scalar`` repeated to the length of ``values``.

    Row-level values used inside a per-element lambda are passed this way,
    through ``zip_with``, so they are computed once per row rather than
    once per element.
    """
    return F.array_repeat(scalar, F.size(values))


def softmax(logits: Column) -> Column:
    """Probabilities from logits, stable for large values (the maximum is subtracted)."""
    ex = F.zip_with(logits, broadcast_scalar(logits, F.array_max(logits)), lambda v, m: F.exp(v - m))
    return normalise_sum(ex)


def normalise_sum(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return F.zip_with(values, broadcast_scalar(values, total), lambda v, t: v / t)


def argmax(values: Column) -> Column:
    """0-based index of the first largest entry."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def as_doubles(values: Column) -> Column:
    return F.transform(values, lambda v: v.cast("double"))


def product(values: Column) -> Column:
    return F.aggregate(values, F.lit(1), lambda acc, v: acc * v)


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    A Column used several times in an expression is otherwise evaluated at
    every use when it cannot be shared by code generation (for instance a
    higher-order rewrite of a text). Wrapping it in a one-element array and
    applying ``body`` to the element binds it to a lambda variable instead.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
