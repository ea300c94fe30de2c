"""Column expressions used across the jobs."""

from .json import parse_json_column
from .payloads import parse_strict, with_parsed_payload
from .text import archive_kind, base_name, name_key, normalize_header, strip_gz, trim_spaces, zero_pad

__all__ = [
    "archive_kind",
    "base_name",
    "name_key",
    "normalize_header",
    "parse_json_column",
    "parse_strict",
    "strip_gz",
    "trim_spaces",
    "with_parsed_payload",
    "zero_pad",
]
