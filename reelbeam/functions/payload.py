"""Message bodies: lenient UTF-8 decoding and strict JSON-object parsing.

Bodies are meant to be UTF-8 JSON objects, but the broker delivers whatever a device
sent: invalid bytes, plain text, truncated JSON, arrays, single-quoted pseudo-JSON or
an object followed by junk. Everything here is built from Spark built-ins, so it runs
inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One well-formed UTF-8 sequence, written over upper-case hex pairs (RFC 3629 table).
UTF8_SEQUENCE_HEX = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
# Keep each well-formed sequence, drop every other byte (scanning pair by pair).
_DROP_INVALID_BYTES = f"({UTF8_SEQUENCE_HEX})|[0-9A-F]{{2}}"

# Fields of a sensor reading as the devices publish them.
READING_FIELDS = ["sensor_id", "seq", "temperature", "humidity", "voltage", "edge_node", "timestamp"]

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "_malformed",
}
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
# ISO-8601 date-time with an explicit UTC offset.
_ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


# A JSON string; possessive, so that long strings need no backtracking.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8_lenient(payload: str | Column) -> Column:
    """Decode bytes as UTF-8, removing every byte that is not part of a valid sequence.

    Valid bodies (the normal case) are a plain cast; only invalid ones take the
    hex-level repair, so the regular expression runs on a small fraction of rows.
    An encoded U+FFFD is valid and is kept; an empty body gives ''.
    """
    b = _col(payload)
    text = b.cast("string")
    repaired = F.unhex(F.regexp_replace(F.hex(b), _DROP_INVALID_BYTES, "$1")).cast("string")
    return F.when(b.isNull(), F.lit(None).cast("string")).when(F.is_valid_utf8(text), text).otherwise(repaired)


def parse_json_object(text: str | Column, fields: list[str] | None = None) -> Column:
    """Parse text as one JSON object; null unless the whole text is exactly one object.

    The grammar is JSON plus NaN, Infinity and -Infinity, surrounded by optional white
    space; a repeated key keeps its last value. Plain text, truncated JSON, single
    quotes, arrays, scalars and an object followed by anything but white space all
    give null. Each requested field comes back as a VARIANT (SQL null when the key is
    absent, a variant null for a JSON null), so callers can check JSON types exactly.
    """
    t = _col(text)
    fields = fields or READING_FIELDS
    schema = "v STRUCT<" + ", ".join(f"`{f}`: VARIANT" for f in fields) + ">, _malformed STRING"
    # Wrapping in {"v": ...} makes Spark's parser reject most trailing junk; junk that
    # starts with '}' or ',' would close or extend the wrapper, so those (rare) texts
    # are also checked wrapped in an array, which rejects them.
    wrapped = F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), schema, _JSON_OPTIONS)
    as_array = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "ARRAY<STRING>", _JSON_OPTIONS)
    closes_early = t.rlike(r"\}\s*[,}]")
    single_value = F.when(closes_early, F.coalesce(F.size(as_array) == 1, F.lit(False))).otherwise(F.lit(True))
    # The parser also takes these spellings of infinity, which are not part of the grammar.
    other_infinity = F.when(
        t.contains("INF") | t.contains("+Infinity"), F.regexp_replace(t, _JSON_STRING, "").rlike(r"INF|\+Infinity")
    ).otherwise(F.lit(False))
    # Without the leading brace, 'null, "v": {...}' would fill the wrapper's field anew.
    single_value = single_value & t.rlike(r"^\s*\{") & ~other_infinity
    ok = wrapped.isNotNull() & wrapped["_malformed"].isNull()
    return F.when(single_value, F.when(ok, wrapped["v"]).otherwise(_fields_apart(t, fields)))


def _fields_apart(text: Column, fields: list[str]) -> Column:
    """The object's fields, each parsed by itself; null where ``text`` isn't a valid object.

    A value that repeats a key inside can't become a VARIANT and fails the parse of all fields
    at once. Parsed apart, only that value is null.
    """
    wrapper = F.concat(F.lit('{"v":'), text, F.lit("}"))

    def parse(types: str) -> Column:
        return F.from_json(wrapper, f"v STRUCT<{types}>, _malformed STRING", _JSON_OPTIONS)

    def value(field: str) -> Column:
        alone = parse(f"`{field}`: VARIANT")
        return F.when(alone["_malformed"].isNull(), alone["v"][field]).alias(field)

    plain = parse(", ".join(f"`{f}`: STRING" for f in fields))
    return F.when(plain["v"].isNotNull() & plain["_malformed"].isNull(), F.struct(*[value(f) for f in fields]))


def variant_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def variant_integer(v: Column) -> Column:
    """The value when it is a JSON integer that fits in 64 bits, else null.

    Integer tokens parse as integer variants; '2.0' parses as a decimal and is not an
    integer, and integers beyond 64 bits parse as decimals and do not fit anyway.
    """
    return F.when(F.schema_of_variant(v).isin(_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def variant_number(v: Column) -> Column:
    """The value as a double when it is a JSON number (NaN included), else null."""
    typ = F.schema_of_variant(v)
    is_num = typ.isin(_INTEGER_TYPES + ["DOUBLE", "FLOAT"]) | typ.startswith("DECIMAL")
    return F.when(is_num, F.try_variant_get(v, "$", "double"))


def key_text(v: Column) -> Column:
    """Text a Python f-string would give for the parsed value, for the common types.

    A string is used as is, JSON null gives 'None', true/false give 'True'/'False',
    an integer its decimal digits; other values use their JSON text.
    """
    typ = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), F.lit("None"))
        .when(typ == F.lit("STRING"), F.variant_get(v, "$", "string"))
        .when(typ == F.lit("BOOLEAN"), F.when(F.variant_get(v, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
        .otherwise(F.to_json(v))
    )


def sensor_key(text: str | Column, missing: str = "unknown") -> Column:
    """The payload's sensor_id as a store key, or ``missing`` when the body is not a
    JSON object or has no sensor_id."""
    obj = parse_json_object(text, ["sensor_id"])
    sid = obj["sensor_id"]
    # Integers of more than 38 digits become doubles; their digits are still in the text.
    digits = F.from_json(_col(text), "sensor_id STRING", _JSON_OPTIONS)["sensor_id"]
    long_integer = (F.schema_of_variant(sid) == F.lit("DOUBLE")) & digits.rlike(r"^-?\d+$")
    return (
        F.when(obj.isNull() | sid.isNull(), F.lit(missing))
        .when(long_integer, digits)
        .otherwise(key_text(sid))
    )


def iso_timestamp(text: Column) -> Column:
    """Instant of an ISO-8601 date-time with an explicit offset, else null."""
    return F.when(text.rlike(_ISO_WITH_OFFSET), text.try_cast("timestamp"))


def reading_columns(text: str | Column) -> list[Column]:
    """Typed reading fields of a payload text, null where absent or of the wrong type."""
    return reading_fields(parse_json_object(text, READING_FIELDS))


def reading_fields(obj: Column) -> list[Column]:
    """Typed reading fields of a parsed object (see :func:`parse_json_object`).

    Selecting these from a column that already holds the parsed object keeps the
    parse and the type checks in two small projections instead of one huge one.
    """
    return [
        variant_string(obj["sensor_id"]).alias("sensor_id"),
        variant_integer(obj["seq"]).alias("seq"),
        variant_number(obj["temperature"]).alias("temperature"),
        variant_number(obj["humidity"]).alias("humidity"),
        variant_number(obj["voltage"]).alias("voltage"),
        variant_string(obj["edge_node"]).alias("edge_node"),
        iso_timestamp(variant_string(obj["timestamp"])).alias("reading_ts"),
    ]
