"""JSON inspection with Spark's VARIANT type, so raw bodies never leave the JVM.

``try_parse_json`` turns text into a VARIANT (NULL when the text is not JSON). A
VARIANT keeps object keys sorted and strings decoded, so ``to_json`` of it is a
canonical text: two JSON texts that parse to the same value give the same canonical
text, numbers apart, which are compared by value.

``schema_of_variant`` walks a value to name its type (``STRING``, ``VOID`` for
null, ``OBJECT<...>``, ``ARRAY<...>`` ...). It is the costly step, so callers
compute it once per value into a column and test that column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


# Stands after a text in an array; the parser alone would ignore what follows a value.
_END = "end of the parsed text"


def parse(text: Column) -> Column:
    """The VARIANT of a JSON text; NULL if it is not JSON or more follows the value."""
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    # The one-element array names the parsed value, so that it is parsed once.
    return F.transform(F.array(both), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == _END, F.variant_get(v, "$[0]", "variant")))[0]


def type_name(v: Column) -> Column:
    """Spark's type string of a VARIANT value; SQL NULL for an absent value."""
    return F.schema_of_variant(v)


def is_number(t: Column) -> Column:
    """Whether a type string (from :func:`type_name`) names a JSON number."""
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def is_object(t: Column) -> Column:
    return t.startswith("OBJECT<")


def is_array(t: Column) -> Column:
    return t.startswith("ARRAY<")


def field(v: Column, name: str) -> Column:
    """The value under top-level key ``name``; SQL NULL when the key is absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def keys(v: Column) -> Column:
    """Keys of a JSON object; NULL when the value is not an object."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))


def elements(v: Column) -> Column:
    """Elements of a JSON array as ``array<variant>``; NULL when the value is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def canonical(v: Column, t: Column) -> Column:
    """Canonical text of a JSON value of type string ``t``: numbers by value."""
    return F.when(is_number(t), F.concat(F.lit("#"), F.try_variant_get(v, "$", "double")
                                         .cast("string"))).otherwise(F.to_json(v))
