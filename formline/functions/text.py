"""String expressions for name columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "NA"


def in_set(value: Column, members: Iterable[str]) -> Column:
    """Test exact membership, returning false for null input so the result is safe to negate."""
    return value.isNotNull() & value.isin(list(members))


def full_name(given_name: Column, surname: Column) -> Column:
    """Concatenate given name and surname, substituting `NA` for a null part."""
    return F.concat_ws(
        " ", *(F.coalesce(part, F.lit(MISSING_TEXT)) for part in (given_name, surname))
    )
