"""Literals, finiteness checks and deterministic random numbers.

Expressions that span all thirty features are written as SQL strings: Spark parses one string much faster than it
assembles hundreds of `Column` calls.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_double(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def sql_array(values: Iterable[float], element_type: str) -> str:
    """Return a SQL expression for a constant numeric array."""
    return f"from_json('{json.dumps(list(values))}', 'array<{element_type}>')"


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from one JSON string. The optimizer constant-folds it, so this scales to long arrays."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def is_finite(value: Column) -> Column:
    """Return whether the value is finite, or null for null. NaN gives false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def all_finite(columns: Iterable[str]) -> Column:
    """Return true if all the columns are finite, otherwise false or null. Relies on x * 0 = 0 only for finite x."""
    return F.expr(" + ".join(f"`{name}` * 0D" for name in columns) + " = 0D")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null, preserving the column name."""
    return F.expr(
        f"if(abs(`{column}`) < double('inf'), `{column}`, NULL) AS `{column}`"
    )


def signed_log(value: Column) -> Column:
    """Apply a signed log1p transform: monotonic, nearly linear near 0, and within [-710, 710] for finite doubles."""
    return F.signum(value) * F.log1p(F.abs(value))


def vector(columns: Iterable[str]) -> Column:
    """Assemble the columns into one array of doubles, the cheapest format to pass to NumPy."""
    return F.expr(
        "array({})".format(", ".join(f"double(`{name}`)" for name in columns))
    )


def evaluate_once(value: Column | str) -> Column:
    """Block predicate pushdown so the value is evaluated once per row, however many downstream filters use it.

    Spark pushes a filter below a projection by inlining the projected expressions, which would parse a
    message once for each field that is tested. It does not push filters below a generator.
    """
    return F.explode(F.array(value))


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the arguments to a pseudorandom 64-bit integer that is stable across retries and repartitioning.

    Different salts give independent draws. Distinct values of a single bigint key never collide.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def random_below(
    upper_bound: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a deterministic pseudorandom integer in [0, upper_bound)."""
    return F.pmod(random_bits(seed, salt, *keys), F.lit(upper_bound))


def random_fraction(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a deterministic pseudorandom double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, salt, *keys), 11) * 2.0**-53
