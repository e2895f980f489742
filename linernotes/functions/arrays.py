"""Array expressions. A null array is treated as empty."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def element_count(items: Column | str) -> Column:
    """Return the array size including null elements, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("long")


def has_elements(items: Column | str) -> Column:
    """Return whether the array is non-empty, counting null elements."""
    return element_count(items) > 0


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a generator so predicate pushdown does not re-evaluate it.

    Spark inlines a plain projection into every filter that it pushes past it. It cannot push a
    filter past the generator that produces the filtered column.
    """
    return F.explode(F.array(value))
