"""Surrogate keys: an order-keeping offset of an integral key, as a column and as a SQL function.

The key is ``k + 3 * (2**63 - 1)``. Every bigint maps to a distinct 20-digit value, from
18446744073709551613 for the smallest to 36893488147419103228 for the largest, so the new key sorts as
the old one did and never collides. The result is ``decimal(38,0)``; a null key gives null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Three times the largest bigint: 3 * (2**63 - 1).
SURROGATE_KEY_OFFSET = 3 * (2**63 - 1)

SURROGATE_KEY_SQL_FUNCTION = "surrogate_key"


def surrogate_key(key: Column) -> Column:
    """``key + 27670116110564327421`` as ``decimal(38,0)``; constant-folded, so it stays in codegen."""
    return (key.cast("decimal(20,0)") + F.lit(Decimal(SURROGATE_KEY_OFFSET))).cast("decimal(38,0)")


def register_surrogate_key_function(spark: SparkSession, name: str = SURROGATE_KEY_SQL_FUNCTION) -> str:
    """Make the same arithmetic callable from SQL as ``name(k)`` for this session.

    It is a SQL-language function, which Spark inlines into the calling query, so it is as fast as the
    column expression and needs no Python worker.
    """
    if not name.isidentifier():
        raise ValueError(f"not a valid function name: {name!r}")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(k BIGINT) RETURNS DECIMAL(38,0) "
        f"RETURN CAST(CAST(k AS DECIMAL(20,0)) + {SURROGATE_KEY_OFFSET}BD AS DECIMAL(38,0))"
    )
    return name
