"""SQL expression strings for transformations that touch dozens of columns at once.

Every `Column` operation is a call into the JVM. Over hundreds of columns that takes seconds,
whereas a list of SQL strings is passed in a single call.
"""

from pyspark.sql.types import DataType, DoubleType, FloatType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def null_as_nan(expression: str) -> str:
    """Cast to double and replace null with NaN, so missing values propagate through sums."""
    return f"coalesce(double({expression}), double('NaN'))"


def nan_as_null(expression: str, data_type: DataType = DoubleType()) -> str:
    """Replace NaN with null for floating-point types, leaving other types unchanged."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return f"nanvl({expression}, CAST(NULL AS {data_type.simpleString()}))"
    return expression
