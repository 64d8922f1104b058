"""Strict JSON parsing into a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    raise_error,
    struct,
    to_variant_object,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

# The fast parser rejects strings of 20 million characters, and a parsed value cannot exceed 128 MiB.
_FAST_PARSER_BYTES = 20_000_000
MAX_DOCUMENT_BYTES = 100 << 20

_STRICT_WITH_LONG_STRINGS = {
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _parse_json_array(text: Column) -> Column:
    """Parse a JSON array as VARIANT, returning null if invalid. Raise if it may be valid but is too large to parse."""
    size = octet_length(text)
    size_error = raise_error(
        concat(
            lit("cannot parse a JSON text this large, in bytes: "), size.cast("string")
        )
    )
    with_long_strings = to_variant_object(
        from_json(text, "array<variant>", _STRICT_WITH_LONG_STRINGS)
    )
    fallback = coalesce(with_long_strings, when(size > MAX_DOCUMENT_BYTES, size_error))
    return coalesce(try_parse_json(text), when(size >= _FAST_PARSER_BYTES, fallback))


def parse_json_objects(
    rows: DataFrame, text: Column, field_types: Mapping[str, str]
) -> DataFrame:
    """Parse a text column once, adding ``is_json`` and ``doc``.

    ``is_json`` is true if the whole text is exactly one strict JSON value. ``doc`` is a struct of
    the declared fields if that value is an object, and null otherwise. Keys are case-sensitive, and a
    field with a mismatched type becomes null without affecting the others. A VARIANT field is SQL null
    only if its key is absent. Unparseable text larger than ``MAX_DOCUMENT_BYTES`` fails the job with
    an error reporting its size, rather than being marked invalid.

    Spark's parsers stop after the first value and ignore the rest. To detect trailing content in
    the same pass, the text is parsed as the first element of an array whose second element is a
    sentinel. The sentinel is the hash of the text, so the input cannot forge it.
    """
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["),
        try_validate_utf8(text),
        lit(',{"_seal":'),
        sentinel.cast("string"),
        lit("}]"),
    )
    fields_ddl = ", ".join(
        f"`{name}`: {sql_type}" for name, sql_type in field_types.items()
    )
    parsed_array = try_variant_get(
        _parse_json_array(wrapped), "$", f"array<struct<{fields_ddl}, _seal: bigint>>"
    )
    # A generator blocks predicate pushdown, so filters reuse the parsed result instead of parsing again.
    parsed = rows.select(
        "*",
        inline(array(struct(parsed_array.alias("_sealed"), sentinel.alias("_seal")))),
    )
    is_json = expr("get(_sealed, 1)._seal <=> _seal")
    validated = parsed.withColumns(
        {"is_json": is_json, "doc": when(is_json, get("_sealed", 0))}
    )
    return validated.drop("_sealed", "_seal")
