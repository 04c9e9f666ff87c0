"""Scalar text functions as Spark column expressions.

Everything here stays inside the JVM and whole-stage code generation: no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts of a mutation matrix that mean "missing".
MISSING_LEVEL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# One CSV field after a comma: a double-quoted field (which may hold commas
# and doubled quotes) or a run of non-comma characters. Every field is
# preceded by a comma once one is prepended to the line, so each match
# consumes at least one character. Possessive repetition keeps the stack flat on
# long lines; a quote that is never closed belongs to its field's text.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'
_FIRST_FIELD = r'^("(?:[^"]++|"")*+"|[^,]*)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def after_first(c, sep: str) -> Column:
    """Text after the first ``sep``; NULL when there is none or ``c`` is NULL."""
    return F.get(F.split(_col(c), _quote(sep), 2), 1)


def before_first(c, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when there is none."""
    return F.substring_index(_col(c), sep, 1)


def name_and_alias(c) -> tuple[Column, Column]:
    """Split ``generic (brand)`` items into the generic name and the brand.

    All trailing ``)`` are removed, then the text is cut at `` (``: the
    generic name is the first piece and the brand the second, ``''`` when there
    is none. ``'a (B, C)'`` gives ``a`` and ``B, C``; ``'a (B) (C)'`` gives ``a``
    and ``B)``.
    """
    parts = F.split(F.rtrim(_col(c), F.lit(")")), r" \(", -1)
    return F.get(parts, 0), F.when(_col(c).isNotNull(), F.coalesce(F.get(parts, 1), F.lit("")))


def normalize_line_ends(c) -> Column:
    """Turn CRLF and lone CR into LF."""
    return F.regexp_replace(_col(c), r"\r\n?", "\n")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(c) -> Column:
    """Split one CSV line into its fields; quoted fields lose their quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(c)), F.lit(_FIELD), 1)
    return F.transform(raw, _unquote)


def first_csv_field(c) -> Column:
    """The first CSV field of a line, unquoted, without splitting the rest."""
    return _unquote(F.regexp_extract(_col(c), _FIRST_FIELD, 1))


def parse_level(c) -> Column:
    """A matrix cell as a double; missing tokens and unreadable text are NULL."""
    field = _col(c)
    return F.when(field.isin(*MISSING_LEVEL_TOKENS), F.lit(None).cast("double")).otherwise(
        field.try_cast("double"))


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def _quote(literal: str) -> str:
    """A Java regular expression that matches ``literal`` exactly."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


quote_regex = _quote
