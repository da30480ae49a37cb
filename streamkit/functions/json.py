"""JSON field access with explicit typing rules.

Values arrive as JSON text.  They are parsed once into a VARIANT with
``try_parse_json``; every field is then read from that variant with rules
that keep the JSON type in view:

* text fields keep a JSON string as sent, and give a JSON number's text as
  written (the variant normalises decimals, so the raw token is taken from
  the text and checked against the parsed value);
* integer fields accept JSON numbers (decimals truncate toward zero) and
  integer numeral strings, and flag anything else as bad;
* epoch fields accept only JSON integers and integer numeral strings.

All of it is JVM-side column work; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant whitespace: space, tab, line feed, carriage return.
JSON_WS = " \t\n\r"

INTEGER_NUMERAL = r"^-?[0-9]+\z"
# Follows the parsed text, to show that the text ended where its first value did.
_END = "~end~"
_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def utf8_text(col: Column | str) -> Column:
    """Bytes read as UTF-8, invalid sequences replaced by U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def parse_wrapped(raw: Column | str) -> Column:
    """Parse bytes or text as the first element of an array that ends with a known mark.

    The parser stops after the first value, so the mark shows whether the text
    held one value only; ``only_value`` takes that value out.
    """
    text = (F.col(raw) if isinstance(raw, str) else raw).cast("string")
    return F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))))


def only_value(wrapped: Column) -> Column:
    """The value that ``parse_wrapped`` read, or null if there was not exactly one."""
    ended = (F.try_variant_get(wrapped, "$[1]", "string") == _END) & F.variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(ended, F.variant_get(wrapped, "$[0]", "variant"))


def parse_json(raw: Column | str) -> Column:
    """Parse bytes or text holding exactly one JSON value into a VARIANT.

    Invalid UTF-8, empty text, and text before or after the value give null.
    """
    # The lambda binds the parsed array, so it is parsed once.
    return F.get(F.transform(F.array(parse_wrapped(raw)), only_value), 0)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text is one JSON object (parsed, and braced after trimming)."""
    trimmed = F.trim(text, F.lit(JSON_WS))
    return (
        parsed.isNotNull()
        & trimmed.startswith("{")
        & trimmed.endswith("}")
    )


def field(parsed: Column, name: str) -> Column:
    """The variant of a top-level field; SQL NULL when the field is missing."""
    return F.variant_get(parsed, f"$.{name}", "variant")


def field_type(value: Column) -> Column:
    """Type name of a variant value, such as STRING, BIGINT, DECIMAL(3,1) or VOID."""
    return F.schema_of_variant(value)


def is_present(parsed: Column, name: str) -> Column:
    """True when the object has the field, even as JSON null."""
    return field(parsed, name).isNotNull()


def _is_number(kind: Column) -> Column:
    return (
        kind.isin(*_INT_TYPES, "FLOAT", "DOUBLE")
        | kind.startswith("DECIMAL")
    )


def field_text(parsed: Column, text: Column, name: str) -> Column:
    """A field as text: a string as sent, a number's text as written, null when missing or null.

    A number's written text is found by matching ``"name": <number>`` in the
    raw text and keeping the first token equal to the parsed value.  The one
    case it cannot tell apart is a nested object that repeats the key, earlier
    in the text, with an equal value written differently (``1.50`` and
    ``1.5e0``); then the nested spelling is returned.
    """
    v = field(parsed, name)
    kind = field_type(v)
    as_string = F.try_variant_get(v, "$", "string")
    # Candidate number tokens written under this key; nested objects may repeat the key,
    # so keep the first whose value equals the parsed field.
    tokens = F.regexp_extract_all(
        text, F.lit(r'(?:^|[{,])[ \t\r\n]*"' + name + r'"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+\-]*)'), F.lit(1)
    )
    parsed_double = F.try_variant_get(v, "$", "double")
    same = F.filter(tokens, lambda tok: tok.try_cast("double") == parsed_double)
    raw = F.try_element_at(same, F.lit(1))
    raw_ok = raw.isNotNull()
    exact_number = (kind.startswith("DECIMAL") | kind.isin("FLOAT", "DOUBLE"))
    return (
        F.when(v.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .when(exact_number & raw_ok, raw)
        .otherwise(as_string)
    )


def integer_field(parsed: Column, name: str, blank_as=None):
    """Read an integer field by the record rules.

    Returns ``(value, bad)``: a JSON number truncates toward zero, an integer
    numeral string is read, missing, null or "" give ``blank_as``; anything
    else sets ``bad``.  A number outside the INT range gives null, not bad.
    """
    v = field(parsed, name)
    kind = field_type(v)
    s = F.try_variant_get(v, "$", "string")
    blank = v.isNull() | (kind == "VOID") | ((kind == "STRING") & (s == ""))
    numeral = (kind == "STRING") & s.rlike(INTEGER_NUMERAL)
    number = _is_number(kind)
    value = (
        F.when(blank, F.lit(blank_as).cast("int"))
        .when(number, F.try_variant_get(v, "$", "int"))
        .when(numeral, s.try_cast("int"))
    )
    bad = ~(blank | number | numeral)
    return value, bad


def epoch_field(parsed: Column, name: str):
    """Read an epoch-millisecond field: a JSON integer or an integer numeral string.

    Returns ``(value, usable)``; ``value`` is null whenever ``usable`` is false.
    """
    value = epoch_value(field(parsed, name))
    return value, value.isNotNull()


def epoch_value(v: Column) -> Column:
    """Epoch milliseconds of a field's variant, or null, see ``epoch_field``."""
    kind = field_type(v)
    s = F.try_variant_get(v, "$", "string")
    from_int = kind.isin(*_INT_TYPES)
    from_text = (kind == "STRING") & s.rlike(INTEGER_NUMERAL)
    return (
        F.when(from_int, F.try_variant_get(v, "$", "bigint"))
        .when(from_text, s.try_cast("bigint"))
    )
