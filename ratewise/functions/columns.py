"""Scalar column expressions: parsing, release years, row ids and seeded keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole integer, optionally signed, and a plain decimal number such as
# "4", "3.5", "-1" or ".5".  Anything else ("NA", "four", "3,5", "") is not a number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# The release year is the first four digits in parentheses in a title.
YEAR_PATTERN = r"[(]([0-9]{4})[)]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the end of a line, if there is one."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def trim_space(c: Column | str) -> Column:
    """Trim white space (spaces, tabs, carriage returns) around a field."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def integer_or_null(c: Column | str) -> Column:
    """Parse an integer field; null when it is not a whole number or overflows."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def decimal_or_null(c: Column | str) -> Column:
    """Parse a decimal number field; null when it is not a plain decimal."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def release_year(title: Column | str) -> Column:
    """First ``(dddd)`` in a title as an integer; null when the title has none."""
    found = F.regexp_extract(_col(title), YEAR_PATTERN, 1)
    return F.when(found != "", found.cast("int"))


def row_id(user: Column | str, movie: Column | str, rating: Column | str,
           rated_at: Column | str, occurrence: Column | str) -> Column:
    """Stable row id: the four rating fields plus the occurrence number among equal rows.

    Null fields are written as empty text so every id has five parts.
    """
    parts = [_col(user), _col(movie), _col(rating), _col(rated_at), _col(occurrence)]
    return F.concat_ws(":", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def seeded_key(seed: int, salt: str, rep: int, rid: Column | str) -> Column:
    """Hex md5 of ``'<seed>:<salt>:<rep>:<row id>'``: the seeded draw order of a row.

    It depends only on the seed and the row, never on partitioning.
    """
    return F.md5(F.concat(F.lit(f"{seed}:{salt}:{rep}:"), _col(rid)))
