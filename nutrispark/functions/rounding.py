"""Half-to-even rounding of means, exact and independent of summation order.

A mean of doubles depends in its last bits on the order in which partitions are summed, so
a mean that sits on a rounding tie (an average of 130.11 and 130.12, say) could round either
way from one run or engine to the next. Here every value is summed as an exact integer
count of 1e-10 units and the quotient is rounded half to even with an integer remainder
test, so the rounded mean is the same whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SCALE = 10  # values are summed exactly in units of 1e-10


def exact_units(c: Column) -> Column:
    """A value as an exact integer count of 1e-10 units (for exact sums)."""
    return F.round(c.cast("double") * F.lit(float(10 ** UNIT_SCALE))).cast("decimal(38,0)")


def half_even_quotient(units: Column, count: Column, digits: int) -> Column:
    """``units * 1e-10 / count`` rounded half to even to ``digits`` decimals, in exact integer arithmetic."""
    n = count.cast("decimal(38,0)")
    d = n * F.lit(10 ** (UNIT_SCALE - digits)).cast("decimal(38,0)")
    q0 = F.floor(units / d).cast("decimal(38,0)")
    r0 = units - q0 * d
    q = F.when(r0 < 0, q0 - 1).when(r0 >= d, q0 + 1).otherwise(q0)
    r = units - q * d
    up = (r * 2 > d) | ((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1))
    rounded = F.when(up, q + 1).otherwise(q)
    return F.when(n > 0, rounded.cast("double") / F.lit(float(10 ** digits)))


def mean_half_even(c: Column, digits: int) -> Column:
    """Mean of the non-null values of ``c`` rounded half to even, independent of summation order."""
    return half_even_quotient(F.sum(exact_units(c)), F.count(c), digits)


def mean_half_even_sql(expr: str, digits: int) -> str:
    """The same aggregate as DuckDB SQL."""
    units = f"sum(CAST(round(CAST({expr} AS DOUBLE) * {float(10 ** UNIT_SCALE)}) AS HUGEINT))"
    d = f"(count({expr}) * CAST({10 ** (UNIT_SCALE - digits)} AS HUGEINT))"
    q0 = f"({units} // {d})"
    r0 = f"({units} - {q0} * {d})"
    q = f"(CASE WHEN {r0} < 0 THEN {q0} - 1 WHEN {r0} >= {d} THEN {q0} + 1 ELSE {q0} END)"
    r = f"({units} - {q} * {d})"
    return (f"(CASE WHEN count({expr}) = 0 THEN NULL WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND abs({q} % 2) = 1) "
            f"THEN CAST({q} + 1 AS DOUBLE) ELSE CAST({q} AS DOUBLE) END / {float(10 ** digits)})")
