"""Text helpers: name prefixes, display names, coded answers, gender."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_prefix(name: Column, prefixes=("so ", "we "), ignore_case: bool = False) -> Column:
    """Drop one leading prefix (e.g. 'so ' or 'we ') from a location name; other names are unchanged."""
    alternatives = "|".join(re.escape(p) for p in prefixes)
    flags = "(?i)" if ignore_case else ""
    return F.regexp_replace(name, F.lit(f"{flags}^(?:{alternatives})"), F.lit(""))


def full_name(given: Column, family: Column) -> Column:
    """'given family' where a NULL part counts as empty text and the space stays."""
    return F.concat(F.coalesce(given, F.lit("")), F.lit(" "), F.coalesce(family, F.lit("")))


def concept_from_code(code: Column) -> Column:
    """Concept id text of a padded coded answer: the text before the first 'A' (empty if none)."""
    return F.regexp_extract(code, r"^([^A]*)A", 1)


def normalize_gender(gender: Column) -> Column:
    """'M' for m/male/1 and 'F' for f/female/2 (any case, blanks trimmed), else NULL."""
    g = F.lower(F.trim(gender))
    return F.when(g.isin("m", "male", "1"), F.lit("M")).when(g.isin("f", "female", "2"), F.lit("F"))


def is_male(gender: Column) -> Column:
    """Male as the activity report tests it: M, Male or 1, any case, trailing blanks ignored."""
    return F.lower(F.rtrim(gender)).isin("m", "male", "1")


def is_female(gender: Column) -> Column:
    return F.lower(F.rtrim(gender)).isin("f", "female", "2")


def decode(col: Column, mapping: dict, default=None) -> Column:
    """Simple CASE: map each key to its value, anything else (NULL included) to ``default``."""
    expr = None
    for key, value in mapping.items():
        expr = (F.when(col == F.lit(key), F.lit(value)) if expr is None
                else expr.when(col == F.lit(key), F.lit(value)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def resolve_other(resolved: Column, raw: Column, free_text: Column, other: str = "Other") -> Column:
    """A looked-up value, else the raw value; the answer ``Other`` is replaced by the free-text field."""
    return F.when(raw == F.lit(other), free_text).otherwise(F.coalesce(resolved, raw))


def replace_text(col: Column, old: str, new: str) -> Column:
    """Literal (non-pattern) replacement of every occurrence."""
    return F.replace(col, F.lit(old), F.lit(new))


def hash_id(col: Column) -> Column:
    """Lower-case hex MD5 of the text."""
    return F.md5(col.cast("string"))
