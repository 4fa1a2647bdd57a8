"""JSON rules as Column expressions, evaluated inside the JVM.

A body is *one JSON object* when, after JSON white space, it parses as an object
and nothing but white space follows it.  `try_parse_json` parses the object
(keeping the last value of a repeated key when the session allows it) but
ignores trailing text, so the trailing check is done separately: string
literals are blanked out, and the first object must close at the last
non-blank character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal, written without backtracking loops.
STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# JSON's four white-space characters.
JSON_SPACE = "[ \\t\\n\\r]"


def to_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_variant(text: Column | str) -> Column:
    """The parsed JSON value of `text`, or null when it is not JSON."""
    return F.try_parse_json(to_col(text))


def starts_object(text: Column | str) -> Column:
    """True when the first non-blank character is an opening brace."""
    return F.regexp_like(to_col(text), F.lit(f"^{JSON_SPACE}*\\{{"))


def is_json_object(text: Column | str, variant: Column | None = None) -> Column:
    """True when `text` starts with one JSON object (trailing text allowed)."""
    text = to_col(text)
    v = parse_variant(text) if variant is None else variant
    return F.coalesce(v.isNotNull() & starts_object(text), F.lit(False))


def closes_at_end(text: Column | str) -> Column:
    """True when the first JSON object of `text` is followed only by white space.

    Valid only for text that starts with a JSON object.  A flat object (no
    brackets but its own two braces) needs only the end check; otherwise the
    bracket depth inside the outer braces must never drop below zero.
    """
    blanked = F.regexp_replace(to_col(text), STRING_LITERAL, '""')
    ends_with_brace = F.regexp_like(blanked, F.lit(f"\\}}{JSON_SPACE}*\\z"))
    brackets = F.regexp_replace(blanked, r"[^\[\]{}]", "")
    depth_never_negative = F.aggregate(
        F.split(F.substring(brackets, F.lit(2), F.length(brackets) - 2), ""),
        F.lit(0),
        lambda acc, ch: F.when(acc < 0, acc)
        .when(ch.isin("{", "["), acc + 1)
        .when(ch.isin("}", "]"), acc - 1)
        .otherwise(acc),
    ) >= 0
    return ends_with_brace & F.when(brackets == F.lit("{}"), F.lit(True)).otherwise(depth_never_negative)


def is_exactly_one_object(text: Column | str, variant: Column | None = None) -> Column:
    """True when `text` is one JSON object with only white space around it."""
    return F.coalesce(is_json_object(text, variant) & closes_at_end(text), F.lit(False))


def field(variant: Column, name: str) -> Column:
    """The member `name` of a parsed object: SQL null when absent, a variant
    null when the member is JSON null."""
    return F.try_variant_get(variant, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """The JSON type of a parsed value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(value)


def is_json_string(value: Column) -> Column:
    return json_type(value) == F.lit("STRING")


def is_whole_number(value: Column) -> Column:
    """A JSON number with no fractional part: 5, 1.0 and 1e3 are whole; 1.5 is not."""
    t = json_type(value)
    as_double = F.try_variant_get(value, "$", "double")
    return (
        t.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
        | F.regexp_like(t, F.lit(r"^DECIMAL\(\d+,0\)$"))
        | ((t == F.lit("DOUBLE")) & (F.abs(as_double) < F.lit(float("inf"))) & (F.rint(as_double) == as_double))
    )


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def compact_json_text(text: Column | str) -> Column:
    """`text` with the white space between JSON tokens removed.

    String literals and number literals are kept exactly as written, so the
    result parses to the same object as the input.
    """
    return F.regexp_replace(to_col(text), f"({STRING_LITERAL})|{JSON_SPACE}+", "$1")
