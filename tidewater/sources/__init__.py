"""Readers that return DataFrames: Parquet tables, catalog tables, CSV, XML and landed file sets."""

from .delimited import read_csv, read_text_lines, read_xml, read_xml_tables, string_schema
from .files import check_gzip, expand_tar, expand_tar_lines, first_lines, list_files
from .tables import read_named, read_parquet, read_table, run_sql

__all__ = [
    "check_gzip",
    "expand_tar",
    "expand_tar_lines",
    "first_lines",
    "list_files",
    "read_csv",
    "read_named",
    "read_parquet",
    "read_table",
    "read_text_lines",
    "read_xml",
    "read_xml_tables",
    "run_sql",
    "string_schema",
]
