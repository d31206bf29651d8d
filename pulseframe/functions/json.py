"""Helpers over parsed JSON (Spark ``variant`` values).

A response body is parsed once with ``try_parse_json``, which accepts only strict
JSON.  Looking up a path that is absent gives SQL NULL, while an explicit JSON
``null`` gives a variant null: the two are told apart, as the loader requires.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON kinds of scalar values, as named by schema_of_variant.
_NUMBER_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

# Path of a text's value in what parse_strict returns.
ROOT = "$[0]"


def parse_strict(body: Column) -> Column:
    """Parse text as strict JSON; NULL for empty, truncated or single-quoted text.

    The parser stops at the end of a value and does not look at what follows.  So the
    text is read as the first of two array elements, the second being its own hash:
    with anything behind the value, there are more elements or no array at all.  The
    pair is returned as it is, as taking the value out would copy it: paths into the
    text's value start with :data:`ROOT`.
    """
    mark = F.xxhash64(body)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]")))

    def value(pair: Column) -> Column:
        whole = (get_as(pair, "$[1]", "bigint") == mark) & get(pair, "$[2]").isNull()
        return F.when(whole, pair)

    return F.element_at(F.transform(F.array(pair), value), 1)


def starts_as_object(body: Column) -> Column:
    """True when the text's first non-blank character opens a JSON object."""
    return body.rlike(r"^[ \t\r\n]*\{")


def get(v: Column, path: str) -> Column:
    """Variant at ``path``; SQL NULL when absent, a variant null for an explicit null."""
    return F.variant_get(v, path, "variant")


def get_as(v: Column, path: str, type_name: str) -> Column:
    """Value at ``path`` cast to ``type_name``; NULL when absent, null or not castable."""
    return F.try_variant_get(v, path, type_name)


def is_null(v: Column) -> Column:
    """True for an explicit JSON null."""
    return F.is_variant_null(v)


def elements(v: Column, path: str = "$") -> Column:
    """The elements of the array at ``path`` as an array of variants; NULL if not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def array_length(v: Column, path: str = "$") -> Column:
    """Number of elements of the array at ``path``; NULL if not an array.

    Elements are asked for as booleans, which copies none of them, whatever they are.
    """
    return F.array_size(F.try_variant_get(v, path, "array<boolean>"))


def is_array(v: Column) -> Column:
    """True for a JSON array; a non-empty one is recognised by its first element alone."""
    return F.variant_get(v, "$[0]", "variant").isNotNull() | elements(v).isNotNull()


def holds_array(v: Column, path: str) -> Column:
    """True when an array or an explicit null is at ``path``.

    Looking a value up copies it, so a long array is recognised by its first element alone.
    """
    return get(v, f"{path}[0]").isNotNull() | present_as(get(v, path), "array")


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def kind(v: Column) -> Column:
    """JSON kind name of a scalar variant (``BIGINT``, ``STRING``, ``BOOLEAN``, ``VOID`` for null ...)."""
    return F.schema_of_variant(v)


def present_as(v: Column, expected: str) -> Column:
    """True when ``v`` is present and is null or of the expected kind.

    ``expected`` is ``string``, ``boolean``, ``number``, ``array`` or ``object``.
    """
    if expected == "array":
        ok = is_array(v)
    elif expected == "object":
        ok = is_object(v)
    elif expected == "number":
        ok = kind(v).rlike(_NUMBER_KINDS)
    elif expected == "string":
        ok = kind(v) == "STRING"
    elif expected == "boolean":
        ok = kind(v) == "BOOLEAN"
    else:
        raise ValueError(f"unknown JSON kind {expected!r}")
    return v.isNotNull() & (is_null(v) | ok)
