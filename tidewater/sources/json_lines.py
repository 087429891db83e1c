"""Parsing JSON text into typed columns, exactly and on the JVM.

Lines are parsed once into Spark's VARIANT type.  A member becomes a typed
column only when its JSON kind matches: text only from a JSON string, a
number from any JSON number, an integer only from a JSON integer (a quoted
number or ``200.0`` is not one).  Reading the kind from the parsed value
(``schema_of_variant``) avoids the silent conversions of a schema-driven
JSON reader, which turns ``123`` into the text "123" and fails whole records
on one mistyped member.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
# ISO-8601 instant in UTC: date, 'T', time, optional fraction, 'Z'.
UTC_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"


def parse_variant(text: str | Column) -> Column:
    """The JSON value of ``text`` as a VARIANT; NULL when it does not parse."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(col)


def variant_kind(v: Column, path: str = "$") -> Column:
    """JSON kind of the value at ``path``: STRING, BIGINT, DOUBLE, DECIMAL(p,s), OBJECT<...>, ARRAY<...>, VOID."""
    target = v if path == "$" else F.variant_get(v, path, "variant")
    return F.schema_of_variant(target)


def single_json_value(text: Column) -> Column:
    """True when ``text`` holds one JSON value and nothing after it.

    The VARIANT parser stops after the first complete value.  Wrapped in
    brackets, the text must form an array of exactly one element: a second
    value or trailing text makes the array invalid or longer.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def is_json_object(text: Column, v: Column) -> Column:
    """True when ``text`` is exactly one JSON object (and nothing after its closing brace)."""
    return (
        v.isNotNull()
        & variant_kind(v).startswith("OBJECT<")
        & F.rtrim(text).endswith("}")
        & single_json_value(text)
    )


def member_text(v: Column, name: str) -> Column:
    path = f"$.{name}"
    return F.when(variant_kind(v, path) == "STRING", F.variant_get(v, path, "string"))


def member_number(v: Column, name: str) -> Column:
    path = f"$.{name}"
    return F.when(variant_kind(v, path).rlike(NUMBER_PATTERN), F.variant_get(v, path, "double"))


def member_integer(v: Column, name: str) -> Column:
    path = f"$.{name}"
    return F.when(variant_kind(v, path).isin(*INTEGER_KINDS), F.variant_get(v, path, "bigint"))


def member_utc_instant(v: Column, name: str) -> Column:
    """A member holding ``yyyy-MM-ddTHH:mm:ss[.fraction]Z`` text, as a timestamp; otherwise NULL."""
    text = member_text(v, name)
    return F.when(text.rlike(UTC_INSTANT_PATTERN), text.try_cast("timestamp"))
