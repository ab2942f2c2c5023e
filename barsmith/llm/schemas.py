"""Result schemas of operators that pass an id column through unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def with_id(rows: DataFrame, columns: str) -> StructType:
    """The schema of ``rows``' id column, whatever its type, followed by ``columns``."""
    return StructType([rows.schema["id"], *StructType.fromDDL(columns)])
