"""Missing-value tests and type classification used by the profilers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_kind(data_type: T.DataType) -> str:
    """Profile class of a Spark type: string, numeric, timestamp, array or unknown."""
    if isinstance(data_type, (T.StringType, T.CharType, T.VarcharType)):
        return "string"
    if isinstance(data_type, T.NumericType):
        return "numeric"
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(data_type, T.ArrayType):
        return "array"
    return "unknown"


def is_missing(name: str, data_type: T.DataType) -> Column:
    """True where a value counts as missing.

    Scalars: NULL, or NaN for floating types. Numeric arrays: NULL, or holding
    a NULL, NaN or 0 element. Other arrays: NULL, or holding a NULL element.
    """
    c = F.col(name)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    if isinstance(data_type, T.ArrayType):
        element = data_type.elementType
        if isinstance(element, (T.FloatType, T.DoubleType)):
            bad = F.exists(c, lambda x: x.isNull() | F.isnan(x) | (x == 0))
        elif isinstance(element, T.NumericType):
            bad = F.exists(c, lambda x: x.isNull() | (x == 0))
        else:
            bad = F.exists(c, lambda x: x.isNull())
        return c.isNull() | bad
    return c.isNull()
