"""Lossless edits of JSON documents through variant maps.

A document is read as ``map<string, variant>`` (one level per path segment), present
keys are replaced with ``transform_values``, and the map is turned back into JSON with
``to_variant_object``. Keys that are absent stay absent; every other key keeps its
value and JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaxgrid.sources.documents import is_json_object


def as_object(v: Column) -> Column:
    """The members of a JSON object as ``map<string, variant>`` (NULL when not an object)."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def document_members(text: Column) -> Column:
    """The members of a text that is one JSON object and nothing else; NULL for any other text.

    Of a key that stands twice the last value counts, as for all readers of documents.
    """
    return F.when(is_json_object(text), as_object(F.try_parse_json(text)))


def as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def json_null() -> Column:
    return F.parse_json(F.lit("null"))


def text_value(c: Column) -> Column:
    """A text value as a JSON string, or JSON null when NULL."""
    return F.coalesce(c.cast("string").cast("variant"), json_null())


def replace_present(members: Column, replacements: dict[str, Column]) -> Column:
    """Replace the values of the present keys named in ``replacements``."""
    def pick(k, v):
        expr = None
        for key, new in replacements.items():
            expr = F.when(k == F.lit(key), new) if expr is None else expr.when(k == F.lit(key), new)
        return expr.otherwise(v) if expr is not None else v
    return F.transform_values(members, pick)


def edit_object(v: Column, replacements: dict[str, Column]) -> Column:
    """Edit one nested object (a variant); non-objects are returned unchanged."""
    members = as_object(v)
    return F.when(members.isNotNull(), F.to_variant_object(replace_present(members, replacements))).otherwise(v)


def replace_first(v: Column, new: Column) -> Column:
    """Replace element 0 of a JSON array (a variant); empty arrays and non-arrays are unchanged."""
    items = as_array(v)
    edited = F.transform(items, lambda x, i: F.when(i == 0, new).otherwise(x))
    return F.when(items.isNotNull(), F.to_variant_object(edited)).otherwise(v)


def to_json_text(members: Column) -> Column:
    return F.to_json(F.to_variant_object(members))


def json_field(text: Column, path: str, as_type: str = "string") -> Column:
    """Read one path (``$.a.b``, ``$."key with spaces"``, ``$.arr[0]``) from JSON text; NULL when absent."""
    return F.try_variant_get(F.try_parse_json(text), path, as_type)
