"""String expressions: trimming, header normalization, zero padding, path suffixes, name keys.

Everything except :func:`name_key` is a built-in Spark expression and stays inside
whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from .._shipping import ship_package_by_value


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs, other blanks and case stay."""
    return F.trim(_col(c))


def normalize_header(c: Column | str) -> Column:
    """Remove every space, CR and LF, then lowercase.

    Two header lines are considered the same when their normalized forms are
    equal: case and spacing differ freely, while tabs, quotes, a byte-order mark
    and column order still count.
    """
    return F.lower(F.translate(_col(c), " \r\n", ""))


def zero_pad(c: Column | str, width: int = 2) -> Column:
    """Integer to decimal text, left-padded with zeros to ``width``; longer values keep all digits.

    ``lpad`` would cut ``123`` to ``12`` at width 2, ``format_string`` never truncates.
    """
    if width < 1:
        raise ValueError("width must be positive")
    return F.format_string(f"%0{width}d", _col(c))


def archive_kind(path: Column | str) -> Column:
    """Classify a path by suffix, case-sensitively: ``tar.gz``, ``tar`` (``tar``/``TAR``), ``gz`` or ``other``.

    ``.tgz`` counts as ``other``.
    """
    p = _col(path)
    return (
        F.when(p.endswith("tar.gz"), F.lit("tar.gz"))
        .when(p.endswith("tar") | p.endswith("TAR"), F.lit("tar"))
        .when(p.endswith(".gz"), F.lit("gz"))
        .otherwise(F.lit("other"))
    )


def is_tar_archive(path: Column | str) -> Column:
    """True for names ending in ``tar.gz``, ``tar`` or ``TAR`` (``.tgz`` excluded)."""
    p = _col(path)
    return p.endswith("tar.gz") | p.endswith("tar") | p.endswith("TAR")


def strip_gz(path: Column | str) -> Column:
    """Drop one final ``.gz`` suffix; other names pass unchanged."""
    return F.regexp_replace(_col(path), r"\.gz$", "")


def base_name(path: Column | str) -> Column:
    """Text after the last slash of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def glob_to_regex(pattern: str) -> str:
    """Translate a shell glob (``*``, ``?``, ``[...]``) into an anchored Java regular expression."""
    out = ["^"]
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j == -1:
                out.append(r"\[")
            else:
                body = pattern[i + 1 : j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append("\\" + ch if not ch.isalnum() and ch != "_" else ch)
        i += 1
    out.append("$")
    return "".join(out)


def hadoop_glob(pattern: str) -> str:
    """The shell glob ``pattern`` for Hadoop's file filters, where braces are special too."""
    return pattern.replace("\\", "\\\\").replace("{", "\\{").replace("}", "\\}")


def first_line_raw(content: Column | str) -> Column:
    """Content up to and including the first LF (all of it when there is none), decoded as UTF-8.

    The LF is looked for in the content read as ISO-8859-1, where a byte is a character,
    so its place cuts the bytes and never a character.
    """
    end = F.instr(F.decode(_col(content), "ISO-8859-1"), "\n")
    return F.decode(F.when(end > 0, F.substring(_col(content), F.lit(1), end)).otherwise(_col(content)), "UTF-8")


def _name_key_py(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


@pandas_udf(StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(_name_key_py)


def name_key(c: Column | str) -> Column:
    """Matching key for person names: Unicode NFC form, outer white space trimmed,
    inner runs of white space collapsed to one space, then lower-cased.

    Spark has no Unicode normalization function, so this one step runs as an
    Arrow-batched pandas UDF; the grouping around it stays in the JVM.
    """
    ship_package_by_value()
    return _name_key_udf(_col(c))
