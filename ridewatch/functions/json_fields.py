"""Reading fields of JSON text through Spark's Variant type.

Variant keeps the distinction the feed relies on: an absent field is SQL NULL,
while an explicit JSON ``null`` is a Variant null.  Typed extraction uses
``try_variant_get`` so a bad value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of a published ride event, each kept as Variant until converted.
MESSAGE_FIELDS = [
    "entityId",
    "timestamp_ms",
    "status",
    "name",
    "waitTime",
    "entityType",
]


def _struct_ddl(fields: list[str]) -> str:
    return "struct<" + ", ".join(f"`{f}`: variant" for f in fields) + ">"


def parse_json_object(text: Column, fields: list[str]) -> Column:
    """Parse JSON text and return the named top-level fields as a struct of Variants.

    The result is NULL when the text is NULL, not valid UTF-8, not valid JSON
    (duplicate keys count as invalid) or JSON other than an object.  Inside the
    struct an absent field is NULL and an explicit ``null`` is a Variant null.
    """
    as_text = text.cast("string")
    parsed = F.try_parse_json(F.when(F.is_valid_utf8(as_text), as_text))
    return F.try_variant_get(parsed, "$", _struct_ddl(fields))


def variant_object(v: Column, fields: list[str]) -> Column:
    """A Variant as a struct of the named fields, NULL unless it is an object."""
    return F.try_variant_get(v, "$", _struct_ddl(fields))


def is_present(v: Column) -> Column:
    """True when the field exists, even if it holds JSON null."""
    return v.isNotNull()


def is_json_null(v: Column) -> Column:
    """True when the field exists and holds JSON null."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def field_text(v: Column) -> Column:
    """A field as text: a JSON string unchanged, another value as its JSON text.

    JSON null and an absent field both give NULL.
    """
    return F.try_variant_get(v, "$", "string")


def field_int(v: Column) -> Column:
    """A field as INT: an integer within range, a number truncated toward zero,
    or text holding an integer.  Booleans, other text, out-of-range numbers,
    objects and arrays give NULL."""
    return F.when(
        F.schema_of_variant(v) != F.lit("BOOLEAN"),
        F.try_variant_get(v, "$", "int"),
    )


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_document(text: Column, fields: str) -> Column:
    """JSON text as an array of two structs: the declared ``fields`` of the text's
    object, and a mark that shows where the text ends (see ``is_object``).

    The text stands in a list together with its own hash. The list has exactly two
    elements, the second one that hash, only if the text is exactly one JSON value:
    text that goes on after its value adds elements or ends the list early. The
    whole array is NULL for text that is malformed or, but for ``null``, no object.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',{"h":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    return F.from_json(wrapped, f"array<struct<{fields}, h: bigint>>", _STRICT_JSON)


def with_document(text: Column, fields: str, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of ``read_document``'s result, which is computed once however often it is used."""
    return F.get(F.transform(F.array(read_document(text, fields)), use), 0)


def is_object(text: Column, read: Column) -> Column:
    """Whether ``text``, read by ``read_document``, is valid UTF-8 holding exactly one JSON object."""
    whole = (F.size(read) == 2) & F.get(read, 0).isNotNull() & (F.get(read, 1).getField("h") == F.xxhash64(text))
    return F.coalesce(F.is_valid_utf8(text) & whole, F.lit(False))


def is_document(text: Column, read: Column) -> Column:
    """Whether ``text``, read by ``read_document``, is valid UTF-8 holding exactly one
    JSON value of any kind. Only text that is no object is parsed again."""
    wrapped = F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))
    again = F.from_json(wrapped, "array<variant>", _STRICT_JSON)
    whole = (F.size(again) == 2) & (F.try_variant_get(F.get(again, 1), "$", "bigint") == F.xxhash64(text))
    return F.when(is_object(text, read), F.lit(True)).otherwise(F.coalesce(F.is_valid_utf8(text) & whole, F.lit(False)))
