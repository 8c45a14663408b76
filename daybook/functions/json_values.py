"""Strict parsing of JSON of any size: variant-based structure checks and lossless value reads."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    map_values,
    octet_length,
    raise_error,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Casting to these types checks a value's JSON type without copying its contents.
_ANY_OBJECT = "struct<>"
_ANY_LIST = "array<array<boolean>>"

_READER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
# A variant is limited to 128 MiB and uses less than four bytes per byte of JSON.
_SURELY_FITS_VARIANT = 32 << 20

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# Captures an object key, or the first character and enclosing quotes of a string value.
_NAME_OR_STRING = (
    rf'("{_STRING_CONTENT}"\s*+:)|("(?:[^"\\]|\\u.{{4}}|\\.)?+){_STRING_CONTENT}(")'
)
_LONG_DIGIT_RUN = r"(\d{300})\d++"
# Captures everything up to the next number that isn't a plain integer, then that number. Strings
# are consumed whole, so digits inside them never match as numbers.
_NEXT_FRACTION = (
    rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}"|(?!-0)-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)
# Randomly generated per process and never persisted, so it cannot collide with reply content.
_NUMBER_MARKER = f"~{uuid.uuid4().hex}~"


def strict_document(text: Column) -> Column:
    """Parse the structure of a single RFC 8259 value with no duplicate keys, or return null.

    Text too large for a variant is validated by the streaming parser instead, and only a copy with
    truncated string values and long numbers is converted to a variant. Valid JSON therefore never
    yields null because of its size: if even the truncated copy may be too large, this raises.
    Access the result through :class:`JsonValue`.
    """
    truncated = regexp_replace(text, f"{_NAME_OR_STRING}|{_LONG_DIGIT_RUN}", "$1$2$3$4")
    size_error = raise_error(
        "A JSON text has too many values to check its member names"
    )
    size_guard = when(octet_length(truncated) > _SURELY_FITS_VARIANT, size_error)
    fallback = when(
        _is_well_formed(text), coalesce(_parse_single_variant(truncated), size_guard)
    )
    return coalesce(_parse_single_variant(text), fallback)


def _is_well_formed(text: Column) -> Column:
    """Check that the JSON reader can parse the text, without materializing its contents."""
    wrapped = concat(lit('{"text":'), text, lit(f',"{_NUMBER_MARKER}":true}}'))
    return read_json(wrapped, f"`{_NUMBER_MARKER}` boolean")[_NUMBER_MARKER]


def _parse_single_variant(text: Column) -> Column:
    """Parse exactly one JSON value, rejecting trailing content.

    ``try_parse_json`` stops after the first value and ignores the rest. To detect this, the text
    is wrapped in an array and followed by its own checksum. The checksum is at index 1 only if
    the text contains exactly one value.
    """
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    verified = F.filter(
        array(try_parse_json(wrapped)),
        lambda document: try_variant_get(document, "$[1]", "bigint") == checksum,
    )
    return get(verified, 0)


@dataclass(frozen=True)
class JsonValue:
    """A JSON path into a :func:`strict_document`, such as ``JsonValue(document)["data"][0]``.

    Use it only to inspect types and sizes. Spark decodes variant keys and strings with the JVM's
    default charset, which corrupts accented characters on executors that don't default to UTF-8.
    """

    document: Column
    path: str = "$[0]"

    def __getitem__(self, key: str | int) -> JsonValue:
        suffix = f"[{key}]" if isinstance(key, int) else f".{key}"
        return JsonValue(self.document, self.path + suffix)

    def is_object(self) -> Column:
        return isnotnull(self._cast(_ANY_OBJECT))

    def is_list(self) -> Column:
        return isnotnull(self._cast(_ANY_LIST))

    def length(self) -> Column:
        """Return the array length, or null if the value is not an array."""
        return array_size(self._cast(_ANY_LIST))

    def member_lengths(self) -> Column:
        """Return the :meth:`length` of each member, or null if the value is not an object."""
        return transform(
            map_values(self._cast(f"map<string, {_ANY_LIST}>")), array_size
        )

    def scalar_text(self) -> Column:
        """Return a scalar as normalized JSON (``null`` if absent); SQL NULL for non-scalars."""
        text = coalesce(to_json(self._cast("variant")), lit("null"))
        return when(~self.is_object() & ~self.is_list(), text)

    def _cast(self, data_type: str) -> Column:
        """Cast the value to ``data_type``; missing or incompatible parts become null."""
        return try_variant_get(self.document, self.path, data_type)


def json_kind(variant: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``boolean``, ``number`` or ``null``."""
    root = JsonValue(variant, "$")
    type_names = expr("map('STRING', 'string', 'VOID', 'null', 'BOOLEAN', 'boolean')")
    scalar_type = coalesce(type_names[schema_of_variant(variant)], lit("number"))
    return (
        when(root.is_object(), "object")
        .when(root.is_list(), "array")
        .otherwise(scalar_type)
    )


def read_json(text: Column, data_type: str) -> Column:
    """Parse standard JSON with ``from_json``, allowing strings and numbers of any length."""
    return from_json(text, data_type, _READER_OPTIONS)


def protect_numbers(text: Column) -> Column:
    """Wrap numbers that the reader would reformat in marker-prefixed strings. Expects valid JSON.

    Spark's reader converts them to doubles: ``4.500`` becomes ``4.5``, and ``12345678.25`` becomes
    ``1.234567825E7``. Apply :func:`restore_numbers` to every value read from the result.
    """
    return regexp_replace(text, _NEXT_FRACTION, f'$1"{_NUMBER_MARKER}$2"')


def restore_numbers(value: Column) -> Column:
    """Undo :func:`protect_numbers` for a single number or the JSON text of an array or object."""
    unwrapped = regexp_replace(value, rf'"?{_NUMBER_MARKER}([^"]++)"?', "$1")
    return when(value.contains(_NUMBER_MARKER), unwrapped).otherwise(value)
