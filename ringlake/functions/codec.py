"""Turning log bytes into typed events and typed events back into JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringlake.contract import EVENT_FIELDS, EVENT_SCHEMA, INGEST_REQUIRED, INTEGER_FIELDS, STRING_FIELDS
from ringlake.functions import json_rules as J
from ringlake.session import use_ingress_json_rules

# Strict JSON for the typed parse: no single quotes, no NaN or Infinity; the
# text of a record that did not convert cleanly goes to a corrupt-record field.
CORRUPT = "_corrupt"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "columnNameOfCorruptRecord": CORRUPT}
PARSE_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType(), True)])


def evaluate_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Select `keep` plus each named expression, evaluated once per row.

    The optimizer inlines a projected expression into every later filter that
    uses it, so a JSON parse referenced by a filter would run again for each
    reference.  Producing the values through a generator keeps later filters
    above it: each row's expressions are computed exactly once.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def decode_value(value: Column | str = "value") -> Column:
    """Log value bytes as UTF-8 text."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def parse_event(text: Column | str) -> Column:
    """Parse JSON text against the fixed eight-field schema; never raises.

    Field names match exactly.  Unknown keys are discarded, a repeated key keeps
    its last value, a number or boolean in a string field becomes its JSON text,
    and an integer field that is not a 32-bit JSON integer becomes null.  Text
    after the first complete object is ignored.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.from_json(c, PARSE_SCHEMA, STRICT_JSON)


def parsed_object(event: Column, text: Column) -> Column:
    """True when the text parsed as one JSON object.

    A record that converted cleanly is one; for a flagged record (a mistyped
    field or a syntax error, after which the typed parse may still hold the
    fields read before it) the variant parse decides.
    """
    return F.when(event[CORRUPT].isNull(), F.lit(True)).otherwise(J.is_json_object(text))


def flatten_event(df: DataFrame, struct_col: str = "event", keep: list[str] | None = None) -> DataFrame:
    """Expand the parsed struct into the eight event columns."""
    keep = keep or []
    return df.select(*keep, *[F.col(f"{struct_col}.{name}").alias(name) for name in EVENT_FIELDS])


def complete(df: DataFrame) -> Column:
    """Rows the ingest keeps: player and event type are present."""
    cond = F.lit(True)
    for name in INGEST_REQUIRED:
        cond = cond & F.col(name).isNotNull()
    return cond


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows without a player or an event type, which includes unparseable ones."""
    return df.where(complete(df))


def _repeated_key(text: Column, name: str) -> Column:
    """True when `name` appears more than once as a top-level member name.

    A pattern count finds plain repeats; a name can also be written with
    \\u escapes, so texts holding one are checked on their decoded top-level
    names.  A nested member of the same name can only cause a needless
    second parse, never a wrong value.
    """
    plain = F.regexp_count(text, F.lit(f'"{name}"[ \\t\\n\\r]*:')) > 1
    decoded = F.coalesce(F.size(F.filter(F.json_object_keys(text), lambda k: k == F.lit(name))) > 1, F.lit(False))
    return plain | (text.contains("\\u") & decoded)


def _last_integer(text: Column, name: str) -> Column:
    """The last value of member `name` when it is a JSON integer literal in 32-bit range.

    The variant parse keeps the last value of a repeated key and tells an
    integer literal (BIGINT) from one written with a fraction or exponent.
    """
    value = F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value).isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
                  F.try_variant_get(value, "$", "int"))


# A string field that holds a number with a fraction or an exponent.
UNQUOTED = f'"({"|".join(STRING_FIELDS)})"[ \\t\\n\\r]*:[ \\t\\n\\r]*-?[0-9]+[.eE]'


def _number_text(text: Column, name: str, parsed: Column) -> Column:
    """The number that member `name` holds, as it is written; `parsed` if it holds anything else.

    The typed parse writes such numbers its own way (1e3 as 1000.0).  Of several
    members of that name, nested ones included, the last with the parsed value counts.
    """
    number = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    written = F.regexp_extract_all(text, F.lit(f'"{name}"[ \\t\\n\\r]*:[ \\t\\n\\r]*({number})'), F.lit(1))
    equal = F.filter(written, lambda x: x.try_cast("double") == parsed.try_cast("double"))
    quoted = J.is_json_string(F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant"))
    return F.when((F.size(equal) > 0) & ~F.coalesce(quoted, F.lit(True)), F.try_element_at(equal, F.lit(-1))).otherwise(parsed)


def event_columns(event: Column, text: Column) -> list[Column]:
    """The eight fields of a parsed event.

    An integer member that `text` repeats has its last value; a number in a string field is as `text` writes it.
    """
    unquoted = F.regexp_like(text, F.lit(UNQUOTED))
    return [(F.when(_repeated_key(text, name), _last_integer(text, name)).otherwise(event[name]) if name in INTEGER_FIELDS
             else F.when(unquoted, _number_text(text, name, event[name])).otherwise(event[name])).alias(name) for name in EVENT_FIELDS]


def parse_records(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode, parse, flatten and filter log records (the table ingest's rules).

    Only a complete JSON object is kept (the typed parse alone may keep the
    fields read before a syntax error).  A repeated integer member must take
    its last value; the typed parse keeps the last value only when it
    converts, so bodies that repeat an integer member take those members from
    the variant parse.  Both checks need the session setting from
    `ringlake.session.use_ingress_json_rules`.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    use_ingress_json_rules(log.sparkSession)
    text = decode_value("value")
    parsed = evaluate_once(log, keep, event=parse_event(text), _text=text)
    parsed = parsed.where(parsed_object(F.col("event"), F.col("_text")))
    return drop_incomplete(parsed.select(*keep, *event_columns(F.col("event"), F.col("_text"))))


def encode_event(df: DataFrame) -> DataFrame:
    """Serialise the eight fields as compact one-line JSON, omitting null fields."""
    return df.select(F.to_json(F.struct(*[F.col(n) for n in EVENT_FIELDS])).alias("value"))


def iso_timestamp(ts: Column | str) -> Column:
    """Format an instant as UTC ISO-8601 text with milliseconds and a Z.

    Built from epoch arithmetic, so the text is UTC whatever the session
    time zone is.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    millis = F.floor(F.unix_micros(c) / 1000)
    day = F.floor(millis / 86_400_000)
    of_day = millis - day * 86_400_000

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"),
        two(F.floor(of_day / 3_600_000)), F.lit(":"), two(F.floor(of_day / 60_000) % 60), F.lit(":"),
        two(F.floor(of_day / 1000) % 60), F.lit("."), F.lpad((of_day % 1000).cast("string"), 3, "0"), F.lit("Z"),
    )
