"""Expressions over array columns: vectors, token sequences and ID lists."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal column."""
    elements = ", ".join(f"{float(value)!r}D" for value in values)
    return F.expr(f"array({elements})").cast("array<double>")


def total(values: Column) -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors in double precision, or null if either is null."""
    return total(F.zip_with(left, right, lambda x, y: x.cast("double") * y))


def length(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return F.sqrt(dot(vector, vector))


def is_nonzero_vector(vector: Column | str) -> Column:
    """Check whether a vector is non-null and has at least one nonzero element."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def pad_left(tokens: Column, size: int, pad_value: int) -> Column:
    """Left-pad an array with ``pad_value`` to ``size`` elements."""
    return F.concat(F.array_repeat(F.lit(pad_value), size - F.size(tokens)), tokens)


def collect_repeated_values(
    value_col: str, count_col: str, *order_by: Column
) -> Column:
    """Collect each value ``count_col`` times into an array sorted by ``order_by``, then by value.

    Values stay run-length encoded until after the shuffle, so a large count costs only one row.
    """
    run = F.struct(
        *order_by,
        F.col(value_col).alias("value"),
        F.col(count_col).cast("int").alias("units"),
    )
    runs = F.sort_array(F.collect_list(F.when(F.col(count_col) > 0, run)))
    return F.flatten(
        F.transform(runs, lambda x: F.array_repeat(x["value"], x["units"]))
    )
