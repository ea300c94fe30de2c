"""JSON text columns to typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_json_column(df: DataFrame, col: str, schema: T.StructType, mode: str = "FAILFAST", **options: str) -> DataFrame:
    """Replace the JSON text column ``col`` by the fields of ``schema``, in place.

    The schema is declared, so no inference pass is needed.  With the default
    ``FAILFAST`` a malformed value fails the job; ``PERMISSIVE`` gives NULL
    fields instead.  Other columns are kept in their positions.
    """
    parsed = F.from_json(F.col(col), schema, {"mode": mode, **options})
    cols = []
    for c in df.columns:
        if c == col:
            cols.extend(F.col("_json").getField(f.name).alias(f.name) for f in schema.fields)
        else:
            cols.append(F.col(c))
    return df.withColumn("_json", parsed).select(*cols)
