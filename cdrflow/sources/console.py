"""Console preview of a result."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Print up to n rows untruncated and return exactly the rows printed.

    Only n rows ever reach the driver.
    """
    rows = df.take(n)
    shown = df.sparkSession.createDataFrame(rows, df.schema)
    shown.show(n, truncate=False)
    return shown
