"""Column expressions over raw decode-service responses.

Bodies are parsed once into Spark's VARIANT type, which keeps JSON types: a missing field, a
JSON null, a string and a number can all be told apart, and numbers read back as their JSON
text. Everything stays in the JVM; malformed bodies (HTML pages, cut-off JSON) parse to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def parse_body(body: Column) -> Column:
    """The body as a VARIANT, or null when it is not complete JSON."""
    return F.try_parse_json(body)


#: A JSON string, or else a number.
STRING_OR_NUMBER = r'("(?:[^"\\]++|\\.)*+")|(-?[0-9][0-9.eE+-]*+)'
#: Can't stand in JSON as it is, so it marks where quotes go.
_MARK = "\x01"


def parse_body_as_text(body: Column) -> Column:
    """As :func:`parse_body`, with every number as a string of its characters: 3.0 stays '3.0'."""
    marked = F.regexp_replace(body, STRING_OR_NUMBER, f"$1{_MARK}$2{_MARK}")
    quoted = F.replace(F.replace(marked, F.lit(_MARK * 2), F.lit("")), F.lit(_MARK), F.lit('"'))
    return F.when(parse_body(body).isNotNull(), parse_body(quoted))


def is_object(v: Column) -> Column:
    """True when a parsed value is a JSON object ('{}' included)."""
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def results(v: Column) -> Column:
    """The ``Results`` array of a parsed body, or null when missing or not an array."""
    return F.try_variant_get(v, "$.Results", "array<variant>")


def field(item: Column, name: str) -> Column:
    """A field of a result item as text: strings as is, numbers and booleans as JSON text."""
    return F.try_variant_get(item, f"$.{name}", "string")


def field_kind(item: Column, name: str) -> Column:
    """How a field appears in an item: missing, null, empty, number or text."""
    raw = F.variant_get(item, f"$.{name}", "variant")
    kind = F.schema_of_variant(raw)
    return (
        F.when(raw.isNull(), "missing")
        .when(F.is_variant_null(raw), "null")
        .when((kind == "STRING") & (F.try_variant_get(raw, "$", "string") == ""), "empty")
        .when(kind.rlike(NUMERIC_TYPE), "number")
        .otherwise("text")
    )


def request_error(http_status: Column, body: Column) -> Column:
    """Why a recorded request failed: timeout, http or parse (in that precedence), else null."""
    return (
        F.when(http_status.isNull(), "timeout")
        .when(http_status != 200, "http")
        .when(~is_object(parse_body(body)), "parse")
    )
