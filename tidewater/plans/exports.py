"""Table exports: one named CSV file with a row index, or parallel gzip CSV parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.indexing import with_row_index
from ..sinks.csv import NULL_MARKER, read_csv_export, write_csv_parts, write_single_csv
from ..session import scratch_path
from ..sources.tables import read_named


def export_single_csv(df: DataFrame, file_path: str, order_by: str, index: str | None = "idx") -> DataFrame:
    """Export ``df`` as one CSV file at ``file_path`` in ``order_by`` order and return it read back.

    With ``index`` a zero-based, gap-free row index in ``order_by`` order is the
    first column (computed in parallel, see
    :func:`tidewater.operators.indexing.with_row_index`).  Values round-trip
    exactly and NULL stays distinct from empty text.
    """
    out = with_row_index(df, order_by, index) if index else df
    order = [index] if index else [order_by]
    write_single_csv(out, file_path, order_by=order)
    schema = T.StructType(([T.StructField(index, T.LongType())] if index else []) + df.schema.fields)
    spark = df.sparkSession
    return read_csv_export(spark, file_path, schema, null_value=NULL_MARKER, multiline=True)


def export_gzip_parts(df: DataFrame, folder: str) -> DataFrame:
    """Replace ``folder`` with gzip CSV parts of ``df`` (header in every part) and return them read back."""
    write_csv_parts(df, folder, compression="gzip")
    return read_csv_export(df.sparkSession, folder, df.schema)


def players_single_csv(spark: SparkSession, data_dir: str, file_path: str | None = None) -> DataFrame:
    """The ``players`` table as one CSV file ``file_path`` (``players.csv`` in a fresh folder under the
    checkpoint folder when not given) with an index in player id order."""
    target = file_path or f"{scratch_path(spark, 'export')}/players.csv"
    return export_single_csv(read_named(spark, data_dir, "players"), target, "player_id")


def innings_gzip_parts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The ``innings`` table as gzip CSV parts in ``folder`` (a fresh folder under the checkpoint
    folder when not given)."""
    return export_gzip_parts(read_named(spark, data_dir, "innings"), folder or scratch_path(spark, "innings-csv"))


TABLE_SINGLE_CSV_EXPORT_SQL = "SELECT CAST(ROW_NUMBER() OVER (ORDER BY player_id) - 1 AS BIGINT) AS idx, * FROM players"

TABLE_GZIP_CSV_EXPORT_SQL = "SELECT * FROM innings"
