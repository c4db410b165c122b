"""JSON access on payload text through Spark's variant type.

Payloads stay ``STRING`` in storage so malformed text survives; they are
parsed to ``VARIANT`` on read.  Variant keeps the distinctions the payload
rules need: an absent key (SQL null) versus JSON ``null``, and a number
versus a numeric-looking string.  Typed extraction is only done after the
type has been tested, because a typed cast would turn ``"5"`` into 5 and
``true`` into 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteforge.schemas import PRICE

# Type names ``schema_of_variant`` gives for JSON numbers.
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """Payload text to a variant; SQL null for null or malformed JSON (NaN included)."""
    return F.try_parse_json(col_of(text))


def as_object(v: Column) -> Column:
    """A variant object as ``map<string, variant>``; null when it is not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """A variant array as ``array<variant>``; null when it is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def member(obj: Column, key: Column | str) -> Column:
    """Value of ``key`` in an object map; SQL null when absent."""
    k = F.lit(key) if isinstance(key, str) else key
    return F.try_element_at(obj, k)


def at_key(v: Column | str, key: str) -> Column:
    """Value of ``key`` in a variant object; SQL null when absent or when ``v`` is no object."""
    return F.try_variant_get(col_of(v), f'$["{key}"]', "variant")


def element(arr: Column, index: int) -> Column:
    """0-based array element; null when out of range."""
    return F.get(arr, F.lit(index))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_number(v: Column) -> Column:
    """True when the variant holds a JSON number (booleans and strings excluded)."""
    t = F.schema_of_variant(v)
    return F.coalesce(t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def number_as_double(v: Column) -> Column:
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def number_as_price(v: Column) -> Column:
    """A JSON number as ``DECIMAL(24,12)``; null when not a number or out of range."""
    return F.when(is_number(v), F.try_variant_get(v, "$", PRICE.simpleString()))


def to_text(v: Column) -> Column:
    """Serialize a variant back to JSON text."""
    return F.to_json(v)
