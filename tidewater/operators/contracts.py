"""Record contracts: named columns of given types that a table must provide.

A contract checks and does not project: extra columns pass through, and every column keeps its type and
order. A missing column, or a column whose type cannot stand in for the contract's (an array or struct
for a string, a narrowing or a string-to-number conversion), is an error that names the column.
``conform=True`` instead projects to the contract's columns and casts, rendering nested values as JSON.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ContractError(ValueError):
    """The data does not satisfy a record contract."""


@dataclass(frozen=True)
class Contract:
    name: str
    fields: tuple[tuple[str, T.DataType], ...]

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in self.fields]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.fields])


def _string_contract(name: str, columns: tuple[str, ...]) -> Contract:
    return Contract(name, tuple((c, T.StringType()) for c in columns))


# The customer record: six string fields, in this order.
CUSTOMER_CONTRACT = _string_contract(
    "customer", ("birthdate", "accounts", "address", "name", "username", "email")
)

# The sensor reading export: the seven header columns, all strings.
HVAC_CONTRACT = _string_contract(
    "hvac_reading", ("ReadDate", "ReadTime", "SetpointF", "MeasuredF", "UnitId", "UnitAgeYears", "BuildingId")
)

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}
_NESTED = (T.ArrayType, T.StructType, T.MapType, T.VariantType)


def _compatible(actual: T.DataType, wanted: T.DataType) -> bool:
    if actual == wanted or isinstance(actual, T.NullType):
        return True
    if isinstance(wanted, T.StringType):
        return not isinstance(actual, _NESTED) and not isinstance(actual, T.BinaryType)
    if type(wanted) in _INTEGRAL_RANK and type(actual) in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[type(actual)] <= _INTEGRAL_RANK[type(wanted)]
    if isinstance(wanted, (T.DoubleType, T.FloatType)):
        return type(actual) in _INTEGRAL_RANK or isinstance(actual, (T.FloatType, T.DoubleType))
    return False


def contract_violations(schema: T.StructType, contract: Contract) -> list[str]:
    """Human-readable problems of ``schema`` against ``contract``; empty when it satisfies it."""
    found = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name, wanted in contract.fields:
        if name not in found:
            problems.append(f"column '{name}' is missing")
        elif not _compatible(found[name], wanted):
            problems.append(f"column '{name}' is {found[name].simpleString()}, not {wanted.simpleString()}")
    return problems


def check_contract(df: DataFrame, contract: Contract, conform: bool = False) -> DataFrame:
    """Raise ``ContractError`` unless ``df`` satisfies ``contract``; return it unchanged (or conformed).

    The check reads only the schema, so it runs before any data is read or written.
    """
    problems = contract_violations(df.schema, contract)
    if conform:
        # Conforming renders nested values as JSON text, so only a missing column is fatal.
        problems = [p for p in problems if p.endswith("is missing")]
    if problems:
        raise ContractError(f"{contract.name} contract: " + "; ".join(problems))
    if not conform:
        return df
    cols = []
    for name, wanted in contract.fields:
        actual = df.schema[name].dataType
        if isinstance(wanted, T.StringType) and isinstance(actual, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(name)).alias(name))
        else:
            cols.append(F.col(name).cast(wanted).alias(name))
    return df.select(*cols)
