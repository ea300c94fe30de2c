"""Access-log payloads: JSON objects ``{"user": BIGINT, "ts": "...", "ips": [STRING, ...]}``.

A payload is *valid* when its text is one JSON object, whatever its fields hold; NULL, empty,
truncated and other texts are invalid.  Of a key that an object repeats, the last value counts, as in most JSON
parsers.  A field of another type than expected is converted
where Spark can and is NULL otherwise.  Payloads are parsed inside a pair of brackets: text after the
object, or a second object, then is no JSON or makes a longer array, so it is noticed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import trim_spaces

_FIELDS = {"user": "bigint", "ts": "timestamp_ntz", "ips": "array<string>"}
# Fields are parsed as variants: a value of an unexpected type then leaves the object valid.
_OBJECTS = f"array<struct<{', '.join(f'{name}: variant' for name in _FIELDS)}>>"
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _objects(payload: Column | str) -> Column:
    """The objects in a payload: an array, NULL if the text is no JSON."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(F.concat(F.lit("["), c, F.lit("]")), _OBJECTS, _STANDARD_JSON)


def _is_one_object(objects: Column) -> Column:
    return F.coalesce((F.size(objects) == 1) & F.get(objects, F.lit(0)).isNotNull(), F.lit(False))


def _field(objects: Column, name: str) -> Column:
    return F.try_variant_get(F.get(objects, F.lit(0))[name], "$", _FIELDS[name])


def parse_strict(payload: Column | str) -> Column:
    """Struct ``(user, ts, ips)``; a payload that is not one JSON object fails the job."""
    objects = _objects(payload)
    checked = F.when(_is_one_object(objects), objects).otherwise(F.raise_error(F.lit("payload is not one JSON object")).cast(_OBJECTS))
    return F.struct(*[_field(checked, name).alias(name) for name in _FIELDS])


def with_parsed_payload(logs: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``valid`` (boolean, never null), ``user``, ``ts`` and ``ips`` parsed from ``payload``.

    Invalid payloads get null fields.  Columns of ``logs`` are kept.
    """
    parsed = logs.withColumn("_j", _objects(payload)).withColumn("valid", _is_one_object(F.col("_j")))
    fields = {name: F.when(F.col("valid"), _field(F.col("_j"), name)) for name in _FIELDS}
    return parsed.withColumns(fields).drop("_j")


def address_occurrences(parsed: DataFrame, *keep: str, drop_empty: bool = False, where: Column | None = None) -> DataFrame:
    """One row per array element of valid payloads: the kept columns, ``pos`` and ``address``.

    ``address`` is the element trimmed of U+0020 spaces; null elements stay null.
    With ``drop_empty`` null and empty addresses are left out, and with ``where`` all elements of lines
    that do not meet it.  Lines without elements are dropped after the arrays are expanded:
    a filter before that would be pushed below the parsing and parse each payload again.
    """
    ips = F.col("ips") if where is None else F.when(where, F.col("ips"))
    rows = parsed.select(*keep, F.posexplode_outer(ips).alias("pos", "element")).where("pos IS NOT NULL")
    rows = rows.withColumn("address", trim_spaces("element"))
    if drop_empty:
        rows = rows.where(F.col("address").isNotNull() & (F.col("address") != ""))
    return rows
