"""Strict JSON parsing and serialization.

String and numeric fields are parsed as ``variant`` to preserve their JSON types. This prevents implicit coercion,
such as accepting the number 7 as a symbol or the string "7" as a price.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    crc32,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_variant_get,
    when,
    zip_with,
)

from tickmood.functions.columns import ColumnOrName, as_column
from tickmood.functions.times import parse_time

# Spark's default JSON timestamp format only has millisecond precision.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "damage",
}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def parse_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct of the declared fields, or return null unless it is exactly one JSON object.

    Spark's parser stops after the first value, so it would accept two concatenated records. To detect
    this, the text is wrapped in an envelope ending with its checksum, which the parser only reaches if
    the object has no trailing content.
    """
    text = as_column(text)
    checksum = crc32(text)
    envelope = concat(
        lit('{"body":'), text, lit(',"seal":'), checksum.cast("string"), lit("}")
    )
    parsed = from_json(
        envelope,
        f"body struct<{fields_ddl}>, seal bigint, damage string",
        _STRICT_JSON_OPTIONS,
    )
    valid_records = F.filter(
        array(parsed),
        lambda record: record["damage"].isNull() & (record["seal"] == checksum),
    )
    return get(valid_records, 0)["body"]


def parse_elements(text: ColumnOrName, array_field: str, element_schema: str) -> Column:
    """Parse a document with :func:`parse_object`, reading the elements of ``array_field`` as variants.

    A variant cannot hold an object with duplicate keys. If variant parsing fails, each element is parsed separately
    using only the fields in ``element_schema``. A masked copy of the text, with all string values emptied, is used
    to distinguish objects from strings.
    """

    def parse_element(element: Column, masked_element: Column) -> Column:
        parsed = to_variant_object(
            from_json(element, element_schema, _STRICT_JSON_OPTIONS)
        )
        return when(masked_element.startswith("{"), parsed).otherwise(
            element.cast("variant")
        )

    masked_text = regexp_replace(
        text, rf'({_JSON_STRING}\s*:)|(?=(")){_JSON_STRING}', "$1$2$2"
    )
    masked_elements = from_json(masked_text, f"{array_field} array<string>")[
        array_field
    ]
    fallback = transform(
        array_compact(array(parse_object(text, f"{array_field} array<string>"))),
        lambda document: struct(
            zip_with(document[array_field], masked_elements, parse_element).alias(
                array_field
            )
        ),
    )
    return coalesce(
        parse_object(text, f"{array_field} array<variant>"), get(fallback, 0)
    )


def get_variant_field(document: Column, path: str) -> Column:
    """Return the field at a dotted path, or null if it is missing or the variant is not an object."""
    return try_variant_get(document, f"$.{path}", "variant")


def is_object(value: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return schema_of_variant(value).startswith("OBJECT")


def text_of(value: Column) -> Column:
    """Return a variant as a string if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def number_of(value: Column) -> Column:
    """Return a variant as a double if it is a finite JSON number, otherwise null.

    Strings, NaN and infinities are serialized with quotes, so they fail the cast.
    """
    return to_json(value).try_cast("double")


def integer_of(value: Column) -> Column:
    """Return a variant as a bigint if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


@dataclass(frozen=True)
class JsonField:
    """A field of a flat JSON record and the function that parses its value."""

    name: str
    reader: Callable[[Column], Column]

    @property
    def parsed_as(self) -> str:
        """The Spark SQL type used to parse this field.

        Only a JSON string can match the timestamp format, so timestamps can skip the more expensive variant type.
        """
        return "string" if self.reader is parse_time else "variant"

    def value(self, record_col: str) -> Column:
        """Return the field's value from a parsed record, or null if it is missing or invalid."""
        return self.reader(col(record_col)[self.name])

    def is_missing(self, record_col: str) -> Column:
        """Return whether the field is absent or JSON null."""
        parsed = col(record_col)[self.name]
        return parsed.isNull() | (
            self.parsed_as == "variant" and is_variant_null(parsed)
        )


def parse_record(text: ColumnOrName, fields: Iterable[JsonField]) -> Column:
    """Parse a flat JSON record with the given fields using :func:`parse_object`."""
    return parse_object(
        text, ", ".join(f"`{field.name}` {field.parsed_as}" for field in fields)
    )


def to_json_object(*columns: ColumnOrName) -> Column:
    """Serialize the columns as a single-line JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
