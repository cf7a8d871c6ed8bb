"""Dense vectors stored as ``array<double>`` columns.

All helpers return JVM-side column expressions so they stay inside the
query plan; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sqdist(x: Column | str, y: Column | str) -> Column:
    """Squared Euclidean distance between two vectors of equal length."""
    return F.aggregate(
        F.zip_with(_col(x), _col(y), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def dist(x: Column | str, y: Column | str) -> Column:
    """Euclidean distance between two vectors of equal length."""
    return F.sqrt(sqdist(x, y))


def dist_fixed(x: Column | str, y: Column | str, dims: int) -> Column:
    """Euclidean distance for vectors of a known, small length.

    Written as plain arithmetic on each coordinate, so it compiles with
    whole-stage code generation instead of running as an array lambda.
    """
    total = None
    for i in range(dims):
        diff = F.get(_col(x), i) - F.get(_col(y), i)
        total = diff * diff if total is None else total + diff * diff
    return F.sqrt(total)


def is_finite(v: Column) -> Column:
    """True for a non-null, non-NaN, finite double."""
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(INF))


def all_finite(x: Column | str) -> Column:
    """True when every element of the vector is a finite double."""
    return F.coalesce(F.forall(_col(x), is_finite), F.lit(False))


def finite_of_length(x: Column | str, dims: int) -> Column:
    """True when the vector holds exactly ``dims`` finite values.

    For short vectors every element gets its own test, which compiles with
    whole-stage code generation (an array lambda would not).
    """
    if dims > 32:
        return _col(x).isNotNull() & (F.size(_col(x)) == dims) & all_finite(x)
    cond = _col(x).isNotNull() & (F.size(_col(x)) == dims)
    for i in range(dims):
        cond = cond & F.coalesce(is_finite(F.get(_col(x), i)), F.lit(False))
    return cond


def vector_literal(values) -> Column:
    """A constant vector."""
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def mean_vector(x: Column | str, dims: int) -> list[Column]:
    """Aggregate expressions for the coordinate-wise mean of a vector column.

    Returns one ``avg`` per coordinate so the aggregation stays a plain
    partial/final hash aggregate; wrap the result with ``F.array``.
    """
    return [F.avg(F.get(_col(x), i)) for i in range(dims)]


def to_csv(x: Column | str, sep: str = ",") -> Column:
    """Join a vector's values with ``sep``.

    Spark prints doubles the way the JVM does (``1.0E-4``, ``NaN``,
    ``Infinity``): the shortest text that reads back to the same double.
    """
    return F.array_join(F.transform(_col(x), lambda v: v.cast("string")), sep)


def truncated_line(x: Column | str, sep: str = "\t") -> Column:
    """Coordinates truncated toward zero and printed as whole numbers.

    ``1.9`` gives ``1``, ``-2.7`` gives ``-2`` and ``-0.4`` gives ``0``.
    Values outside the bigint range, NaN and infinities print as doubles.
    """

    def whole(v: Column) -> Column:
        in_range = is_finite(v) & (F.abs(v) < F.lit(9.0e18))
        toward_zero = F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v))
        return F.when(in_range, toward_zero.cast("string")).otherwise(v.cast("string"))

    return F.array_join(F.transform(_col(x), whole), sep)

