"""Text rendering of a row, the unit in which uncompressed size is measured.

A row renders as ``[`` + its cells in column order joined by ``,`` + ``]``.
A null cell is empty; strings are JSON string literals; numbers and booleans
JSON literals; dates, timestamps, binary and nested values their JSON text.
Finally every occurrence of the word ``undefined`` is deleted, as the legacy
sizing did (it used that word for nulls).  Size is counted in characters,
not bytes, minus one per row.

Cells are rendered through Spark's variant type, so the whole expression stays
in the JVM and works for any schema without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DayTimeIntervalType,
    MapType,
    StringType,
    StructType,
    YearMonthIntervalType,
)

# Word deleted from every row text.
NULL_WORD = "undefined"


def _has_non_string_map_key(dtype: DataType) -> bool:
    if isinstance(dtype, MapType):
        return not isinstance(dtype.keyType, StringType) or _has_non_string_map_key(dtype.valueType)
    if isinstance(dtype, ArrayType):
        return _has_non_string_map_key(dtype.elementType)
    if isinstance(dtype, StructType):
        return any(_has_non_string_map_key(f.dataType) for f in dtype.fields)
    return False


def cell_json(column: Column, dtype: DataType) -> Column:
    """JSON text of one cell; empty string for null."""
    if isinstance(dtype, (DayTimeIntervalType, YearMonthIntervalType)) or _has_non_string_map_key(dtype):
        variant = column.cast("string").cast("variant")
    elif isinstance(dtype, AtomicType):
        variant = column.cast("variant")
    else:
        variant = F.to_variant_object(column)
    return F.coalesce(F.to_json(variant), F.lit(""))


def row_text(schema: StructType) -> Column:
    """The row's text for a DataFrame with ``schema`` (top-level columns)."""
    cells = [cell_json(F.col(f"`{f.name}`"), f.dataType) for f in schema.fields]
    text = F.concat(F.lit("["), F.concat_ws(",", *cells), F.lit("]"))
    return F.replace(text, F.lit(NULL_WORD), F.lit(""))


def row_text_length(schema: StructType) -> Column:
    """Characters of the row text minus one: the per-row size contribution."""
    return F.length(row_text(schema)) - 1
