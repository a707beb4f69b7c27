"""Validation: reason lists per row and the accepted / quarantined split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reasons(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the labels whose failure condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in checks]))


def write_split(validated: DataFrame, path: str, reasons_col: str = "reasons") -> None:
    """Write accepted and quarantined rows in one pass, as the two partitions
    ``outcome=accepted`` and ``outcome=quarantined`` of one Parquet folder."""
    outcome = F.when(F.size(F.col(reasons_col)) == 0, F.lit("accepted")).otherwise(F.lit("quarantined"))
    validated.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
