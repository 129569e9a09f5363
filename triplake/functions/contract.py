"""The trip contract: the 19 columns every raw layout is conformed to.

Raw trip files drift: column names change case or spelling, integer codes
arrive as BIGINT, INT or DOUBLE, times as TIMESTAMP or TIMESTAMP_NTZ, and
columns come and go.  Every layer downstream relies on this one list of names
and types, in this order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The trip contract: column name and Spark type, in stored order.
TRIP_CONTRACT: tuple[tuple[str, str], ...] = (
    ("vendorid", "int"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("ratecodeid", "int"),
    ("store_and_fwd_flag", "string"),
    ("pulocationid", "int"),
    ("dolocationid", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
)

TRIP_COLUMNS: tuple[str, ...] = tuple(name for name, _ in TRIP_CONTRACT)

PERIOD_COLUMNS: tuple[str, ...] = ("dataset_year", "dataset_month")
PICKUP_PERIOD_COLUMNS: tuple[str, ...] = ("pickup_year", "pickup_month")
BRONZE_COLUMNS: tuple[str, ...] = TRIP_COLUMNS + PERIOD_COLUMNS + PICKUP_PERIOD_COLUMNS
REJECT_COLUMNS: tuple[str, ...] = BRONZE_COLUMNS + ("is_pickup_outside_dataset", "reject_reasons")
LABEL_COLUMNS: tuple[str, ...] = ("vendor_desc", "ratecode_desc", "payment_desc")
SILVER_COLUMNS: tuple[str, ...] = BRONZE_COLUMNS + ("is_pickup_outside_dataset",) + LABEL_COLUMNS

SOURCE_FILE = "source_file"

_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def spark_type(name: str) -> T.DataType:
    return _TYPES[name]


def schema_of(columns: list[tuple[str, str]] | tuple[tuple[str, str], ...]) -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in columns])


BRONZE_TYPES: tuple[tuple[str, str], ...] = TRIP_CONTRACT + (
    ("dataset_year", "int"),
    ("dataset_month", "int"),
    ("pickup_year", "int"),
    ("pickup_month", "int"),
)
REJECT_TYPES = BRONZE_TYPES + (("is_pickup_outside_dataset", "int"), ("reject_reasons", "array<string>"))
SILVER_TYPES = BRONZE_TYPES + (
    ("is_pickup_outside_dataset", "int"),
    ("vendor_desc", "string"),
    ("ratecode_desc", "string"),
    ("payment_desc", "string"),
)

# Silver and the reject quarantine as one stored split: every bronze row once,
# labelled when valid, with its reasons when rejected, and its outcome.
OUTCOME = "outcome"
VALID_OUTCOME = "valid"
REJECTED_OUTCOME = "rejected"
SPLIT_TYPES = SILVER_TYPES + (("reject_reasons", "array<string>"), (OUTCOME, "string"))


def normalize_name(name: str) -> str:
    """Column spelling shared by every layout.

    Each character that is not an ASCII letter or digit becomes ``_`` and the
    result is lower-cased: ``VendorID`` -> ``vendorid``,
    ``Trip Distance`` -> ``trip_distance``.
    """
    return re.sub(r"[^A-Za-z0-9]", "_", name).lower()


def normalized_columns(df: DataFrame) -> dict[str, str]:
    """Map normalized name -> raw name, refusing two raw names that collide."""
    seen: dict[str, str] = {}
    for raw in df.columns:
        norm = normalize_name(raw)
        if norm in seen:
            raise ValueError(f"columns {seen[norm]!r} and {raw!r} both normalize to {norm!r}")
        seen[norm] = raw
    return seen


def conform(df: DataFrame, keep: tuple[str, ...] = (SOURCE_FILE,), lenient: bool = False) -> DataFrame:
    """Conform one raw layout to the trip contract in a single projection.

    Present columns are cast to the contract type, missing ones become typed
    NULLs, and columns outside the contract are dropped.  A value that the
    contract type cannot hold fails the load, or becomes NULL if ``lenient``.  Columns named
    in ``keep`` ride along unchanged after the contract columns.  Conforming
    an already conformed frame changes nothing.
    """
    present = normalized_columns(df)
    cols: list[Column] = []
    for name, type_name in TRIP_CONTRACT:
        if name in present:
            raw = F.col(f"`{present[name]}`")
            target = spark_type(type_name)
            cols.append((raw.try_cast(target) if lenient else raw.cast(target)).alias(name))
        else:
            cols.append(F.lit(None).cast(spark_type(type_name)).alias(name))
    for name in keep:
        if name in present:
            cols.append(F.col(f"`{present[name]}`").alias(name))
    return df.select(*cols)


def schema_drift(table_name: str, schema: T.StructType) -> list[tuple[str, str, str | None, str | None, str]]:
    """Compare a raw layout's schema with the contract, column by column.

    Returns ``(source_table, column_name, raw_type, contract_type, status)``
    tuples; status is ``match``, ``cast``, ``missing`` or ``extra``.  Works on
    the schema only, never on the rows.
    """
    raw_types = {
        normalize_name(f.name): f.dataType.simpleString()
        for f in schema.fields
        if normalize_name(f.name) != SOURCE_FILE
    }
    rows: list[tuple[str, str, str | None, str | None, str]] = []
    for name, type_name in TRIP_CONTRACT:
        raw_type = raw_types.get(name)
        if raw_type is None:
            status = "missing"
        elif raw_type == type_name:
            status = "match"
        else:
            status = "cast"
        rows.append((table_name, name, raw_type, type_name, status))
    for name, raw_type in raw_types.items():
        if name not in TRIP_COLUMNS:
            rows.append((table_name, name, raw_type, None, "extra"))
    return rows
