"""Email addresses as people write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy_address(address: Column) -> Column:
    """An email address without surrounding spaces and in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.trim(address)), F.lit(""))
