"""JSON typing expressions for raw feed records.

Two JVM-side parses are combined:

* ``try_parse_json`` (variant) rejects duplicate keys at any depth and tells the JSON type of a
  value (string, number, boolean, array, object, null);
* ``from_json(..., map<string,string>)`` gives each top-level value's text: a string's content,
  or the JSON text of any other value (``7.0`` stays ``7.0``), which separates integers from
  other numbers and feeds the type checks.

The variant reader stops after one value, so a text is one JSON value exactly when it can stand both
as the only element of an array and as the value of an object's only field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value checks for contract types, applied to the value's text.
BIGINT_TEXT = r"^[+-]?[0-9]+\z"
JSON_INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_variant(payload: Column | str) -> Column:
    return F.try_parse_json(_c(payload))


def is_json_value(payload: Column | str) -> Column:
    """True when the text is exactly one JSON value with no repeated key in any object."""
    p = _c(payload)
    alone = F.try_parse_json(F.concat(F.lit("["), p, F.lit("]"))), F.try_parse_json(F.concat(F.lit('{"v":'), p, F.lit("}")))
    return alone[0].isNotNull() & alone[1].isNotNull()


def is_json_object(payload: Column | str) -> Column:
    """True when the text is one well-formed JSON object (no repeated key at any depth)."""
    return F.coalesce(is_json_value(payload) & _c(payload).rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def parsed_once(payload: Column | str) -> Column:
    """An array whose first element is the text's JSON value, if :func:`holds_one_value` says so.

    The text is parsed once, in an array with its own hash behind it: a text that is more or less than one value, or that ends
    the array too early, has something else there.
    """
    p = _c(payload)
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), p, F.lit(","), F.xxhash64(p).cast("string"), F.lit("]"))), "$", "array<variant>")


def holds_one_value(parsed: Column, payload: Column | str) -> Column:
    """Whether the text of :func:`parsed_once` is exactly one JSON value; false for a null."""
    behind = F.try_variant_get(F.get(parsed, F.lit(1)), "$", "bigint")
    return F.coalesce((F.size(parsed) == 2) & (behind == F.xxhash64(_c(payload))), F.lit(False))


def text_map(payload: Column | str) -> Column:
    """Top-level key -> value text (string content, or JSON text of other values)."""
    return F.from_json(_c(payload), "map<string,string>")


def variant_path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def json_kind(value_variant: Column, value_text: Column) -> Column:
    """JSON type name of one value: integer, number, string, boolean, array, object or null.

    ``value_variant`` is the value as a variant, ``value_text`` its text from :func:`text_map`.
    Returns null when the value is absent.
    """
    st = F.schema_of_variant(value_variant)
    numeric = st.isin(*NUMERIC_VARIANT_TYPES) | st.startswith("DECIMAL")
    return (
        F.when(value_variant.isNull(), F.lit(None).cast("string"))
        .when(st == "VOID", "null")
        .when(st == "STRING", "string")
        .when(st == "BOOLEAN", "boolean")
        .when(st.startswith("OBJECT"), "object")
        .when(st.startswith("ARRAY"), "array")
        .when(numeric & value_text.rlike(JSON_INTEGER_TEXT), "integer")
        .when(numeric, "number")
        .otherwise("unknown")
    )


def value_text(value_variant: Column, map_text: Column) -> Column:
    """Text of a value: Jackson's text, except exact decimals that it would print with an exponent."""
    st = F.schema_of_variant(value_variant)
    return F.when(map_text.rlike("[eE]") & st.startswith("DECIMAL"), F.to_json(value_variant)).otherwise(map_text)


def field_value(variant: Column, text: Column, key: str) -> tuple[Column, Column]:
    """(JSON type, text) of top-level ``key`` of a parsed object; both null when absent."""
    vv = F.try_variant_get(variant, variant_path(key), "variant")
    t = value_text(vv, F.try_element_at(text, F.lit(key)))
    return json_kind(vv, t), t


def field_kind(variant: Column, text: Column, key: str) -> Column:
    """JSON type of top-level ``key`` of a parsed object (null when absent)."""
    return field_value(variant, text, key)[0]


def _finite(d: Column) -> Column:
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def typed_value(kind: Column, text: Column, data_type: str) -> tuple[Column, Column]:
    """(is_valid, typed value) of a non-null value for a contract ``data_type``.

    bigint: JSON integer, or a string of optional sign and digits, within range.
    double: finite JSON number, or a plain decimal string ('NaN' and '14,50' are invalid).
    date: a string holding a real calendar date 'YYYY-MM-DD'.
    string: any scalar; a string gives its content, another scalar its JSON text.
    """
    dt = data_type.lower()
    if dt in ("bigint", "long", "int", "integer"):
        ok_shape = ((kind == "integer") & text.rlike(JSON_INTEGER_TEXT)) | ((kind == "string") & text.rlike(BIGINT_TEXT))
        val = F.when(ok_shape, text.try_cast("bigint"))
        return F.coalesce(val.isNotNull(), F.lit(False)), val
    if dt in ("double", "float"):
        num = text.try_cast("double")
        ok_shape = kind.isin("integer", "number") | ((kind == "string") & text.rlike(DECIMAL_TEXT))
        val = F.when(ok_shape & _finite(num), num)
        return F.coalesce(val.isNotNull(), F.lit(False)), val
    if dt == "date":
        d = F.try_to_date(text, "yyyy-MM-dd")
        ok_shape = (kind == "string") & text.rlike(ISO_DATE_TEXT) & (F.substring(text, 1, 4) != "0000")
        val = F.when(ok_shape, d)
        return F.coalesce(val.isNotNull(), F.lit(False)), val
    if dt == "string":
        ok = kind.isin("string", "integer", "number", "boolean")
        return F.coalesce(ok, F.lit(False)), F.when(ok, text)
    raise ValueError(f"unsupported contract data type: {data_type!r}")


def natural_kinds(data_type: str) -> tuple[str, ...]:
    """JSON types that a contract type expects without coercion (used to report retyping)."""
    dt = data_type.lower()
    if dt in ("bigint", "long", "int", "integer"):
        return ("integer",)
    if dt in ("double", "float"):
        return ("integer", "number")
    return ("string",)
