"""Writers: CSV in parallel gzip parts or as one named file."""

from .csv import read_csv_export, write_csv_parts, write_single_csv

__all__ = ["read_csv_export", "write_csv_parts", "write_single_csv"]
