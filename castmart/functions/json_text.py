"""Strict parsers for complete JSON documents.

Spark's JSON functions stop after the first value, so they accept `[1] junk`, and they ignore some syntax
errors. These parsers wrap the input in an envelope first. Anything other than a single complete value makes
the envelope malformed, closes it early, or adds elements or keys to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from castmart.functions.arrays import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# The key is random so that the input cannot forge the end of the envelope.
_ENVELOPE_END_KEY = uuid.uuid4().hex
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_FIELD_NAME_PATTERN = rf'"{_STRING_TAIL_PATTERN}\s*+:'


def _wrap_in_envelope(text: Column) -> Column:
    return F.concat(
        F.lit('{"frame": {"frame start": ['),
        text,
        F.lit(f'], "{_ENVELOPE_END_KEY}": []}}}}'),
    )


def _envelope_schema(schema: str) -> str:
    return f"struct<frame: map<string, array<{schema}>>, error: string>"


def _unwrap_envelope(parsed: Column) -> Column:
    """Return the parsed value as a single-element array, or null if the envelope is invalid."""

    def extract_if_valid(result: Column) -> Column:
        envelope = result["frame"]
        values = result["frame"]["frame start"]
        is_complete = result["error"].isNull() & envelope[_ENVELOPE_END_KEY].isNotNull()
        return F.when(
            is_complete & (F.size(envelope) == 2) & (F.size(values) == 1), values
        )

    return let(parsed, extract_if_valid)


def _parse_with_envelope(text: Column, schema: str) -> Column:
    return _unwrap_envelope(
        F.from_json(
            _wrap_in_envelope(text), _envelope_schema(schema), _STRICT_JSON_OPTIONS
        )
    )


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value of any type. Null input returns false."""
    return _parse_with_envelope(text, "string").isNotNull()


def parse_json_or_null(text: Column, schema: str) -> Column:
    """Parse `text` with `schema`, returning null for invalid JSON and for each nested value of the wrong type.

    The schema may nest arrays and structs of strings and variants. Duplicate field names keep the last value.
    Spark's parser fails on a type mismatch, so those documents are reparsed one nesting level at a time.
    """
    fallback = F.transform(
        _parse_with_envelope(_tag_string_values(text), "string"),
        lambda value: _cast_tagged_value(value, DataType.fromDDL(schema)),
    )
    return F.coalesce(_parse_with_envelope(text, schema), fallback)[0]


def _tag_string_values(text: Column) -> Column:
    """Prefix each JSON string value with a space, so types stay distinguishable when values are parsed as strings."""
    return F.regexp_replace(
        text, f'({_FIELD_NAME_PATTERN})|(")({_STRING_TAIL_PATTERN})', "$1$2 $3"
    )


def _untag_string_values(value: Column) -> Column:
    untagged_json = F.regexp_replace(
        value, f'({_FIELD_NAME_PATTERN})|(") ({_STRING_TAIL_PATTERN})', "$1$2$3"
    )
    return F.when(value.startswith(" "), F.substr(value, F.lit(2))).otherwise(
        untagged_json
    )


def _cast_tagged_value(value: Column, data_type: DataType) -> Column:
    """Cast a tagged value from its string form to `data_type`, returning null on a type mismatch."""
    if isinstance(data_type, ArrayType):
        elements = F.when(value.startswith("["), F.from_json(value, "array<string>"))
        return F.transform(
            elements, lambda element: _cast_tagged_value(element, data_type.elementType)
        )
    if isinstance(data_type, StructType) and all(
        field.dataType == StringType() for field in data_type
    ):
        return F.when(
            value.startswith("{"), F.from_json(_untag_string_values(value), data_type)
        )
    if isinstance(data_type, StructType):
        fields = F.from_json(
            value, ", ".join(f"`{name}` string" for name in data_type.names)
        )
        typed_struct = let(
            fields,
            lambda parsed: F.struct(
                *(
                    _cast_tagged_value(parsed[f.name], f.dataType).alias(f.name)
                    for f in data_type
                )
            ),
        )
        return F.when(value.startswith("{"), typed_struct)
    if isinstance(data_type, VariantType):
        # The variant parser may reject an object with duplicate keys, so parse per element to preserve the others.
        variant_array = F.to_variant_object(
            F.transform(F.from_json(value, "array<string>"), _to_variant)
        )
        return F.when(value.startswith("["), variant_array).otherwise(
            _to_variant(value)
        )
    return _untag_string_values(value)


def _to_variant(value: Column) -> Column:
    return F.when(
        value.startswith(" "), _untag_string_values(value).cast("variant")
    ).otherwise(F.try_parse_json(_untag_string_values(value)))


def read_objects(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse a JSON array into structs with `fields` (name to type), returning null for any other input.

    Non-object elements become null and keep their position.
    """
    return parse_json_or_null(
        text,
        "array<struct<{}>>".format(
            ", ".join(f"`{name}`: {data_type}" for name, data_type in fields.items())
        ),
    )


def parse_field_maps(text: Column) -> Column:
    """Parse the objects in a JSON array into maps for `get_json_type`, preserving duplicate keys."""

    def parse_tagged(tagged_json: Column) -> Column:
        elements = _parse_with_envelope(tagged_json, "array<string>")[0]
        objects = F.filter(elements, lambda element: element.startswith("{"))
        fallback = F.transform(
            objects, lambda element: F.from_json(element, "map<string, string>")
        )
        return F.array_compact(
            F.coalesce(
                _parse_with_envelope(tagged_json, "array<map<string, string>>")[0],
                fallback,
            )
        )

    return let(_tag_string_values(text), parse_tagged)


def get_json_type(value: Column) -> Column:
    """Return the JSON type of a value from `parse_field_maps`: string, number, boolean, array, object or null."""
    types_by_prefix = {
        " ": "string",
        "t": "boolean",
        "f": "boolean",
        "[": "array",
        "{": "object",
    }
    return F.when(value.isNull(), "null").otherwise(
        _lookup_type_name(types_by_prefix, F.substring(value, 1, 1))
    )


def _lookup_type_name(types_by_prefix: Mapping[str, str], prefix: Column) -> Column:
    lookup = F.create_map(
        *(F.lit(text) for entry in types_by_prefix.items() for text in entry)
    )
    return F.coalesce(F.try_element_at(lookup, prefix), F.lit("number"))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, array, object or null."""
    # Match Spark's type names (STRING, BOOLEAN, ARRAY<...>, OBJECT<...>, VOID) on their first two letters.
    types_by_prefix = {
        "ST": "string",
        "BO": "boolean",
        "AR": "array",
        "OB": "object",
        "VO": "null",
    }
    return _lookup_type_name(
        types_by_prefix, F.substring(F.schema_of_variant(value), 1, 2)
    )


def strings_in(value: Column) -> Column:
    """Return the string elements of a variant array, or null if the value is not an array."""
    elements = F.try_variant_get(value, "$", "array<variant>")
    return F.filter(elements, lambda element: json_type(element) == "string").cast(
        "array<string>"
    )


def to_json_array(elements: Column) -> Column:
    """Combine an array of serialized JSON values into a single JSON array string."""
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))


def concat_json_arrays(arrays: Column) -> Column:
    """Concatenate serialized JSON arrays into one. Each must be non-empty and have no surrounding whitespace."""
    return to_json_array(
        F.transform(arrays, lambda text: F.substring(text, 2, F.length(text) - 2))
    )


def to_json_object(columns: Sequence[Column | str]) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
