"""String expressions for keywords and category paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\u0000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_nul(c: Column | str) -> Column:
    """Remove every NUL byte from a string."""
    return F.translate(_col(c), NUL, "")


def clean_keyword(c: Column | str) -> Column:
    """A keyword field without NUL bytes; an empty result means no keyword (null)."""
    return F.nullif(strip_nul(c), F.lit(""))


def tokenize(c: Column | str) -> Column:
    """Split a phrase on runs of white space, dropping empty pieces."""
    return F.array_remove(F.split(_col(c), r"\s+"), "")


def lowercase(c: Column | str) -> Column:
    """Lower-case form used for matching; callers keep the original in another column."""
    return F.lower(_col(c))


def clean_category(c: Column | str) -> Column:
    """Category path as matched: '/' and '&' become spaces, ends trimmed, lower case,
    runs of spaces collapsed to one."""
    spaced = F.translate(_col(c), "/&", "  ")
    trimmed = F.regexp_replace(spaced, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"\s+", " ")


def category_label(name: Column | str, category_id: Column | str, style: str = "brackets") -> Column:
    """Label a category as ``name[id]`` (brackets) or ``name(id)`` (parens)."""
    left, right = {"brackets": ("[", "]"), "parens": ("(", ")")}[style]
    return F.concat(_col(name), F.lit(left), _col(category_id), F.lit(right))


def file_stem(c: Column | str) -> Column:
    """File name without folders and without its last extension."""
    base = F.regexp_extract(_col(c), r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.[^.]*$", "")


def last_path_segment(c: Column | str) -> Column:
    """Last non-empty segment of a URL or path, trimmed."""
    trimmed = F.regexp_replace(F.trim(_col(c)), r"/+$", "")
    return F.regexp_extract(trimmed, r"([^/]*)$", 1)
