"""Column expressions over raw JSON message bodies.

A body is parsed once into a Variant (``try_parse_json``); everything else is
navigation on that value.  Variant keeps the JSON type of each node, which the
feeds need: a quoted ``"ts"`` is not an integer, a numeric ``mid`` is not a
string, and ``"start": null`` differs from a body without ``start``.
Malformed text parses to SQL NULL instead of failing the batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse(value: Column | str) -> Column:
    """Variant of a JSON text, NULL when the text is not JSON.

    Leading and trailing JSON white space is allowed, as in any JSON text.
    """
    return F.try_parse_json(value)


def parse_once(parsed: Column) -> Column:
    """``parsed`` behind an always-true guard on the task's partition id.

    The guard makes the expression non-deterministic for the optimizer, so
    filters written above the projection that computes it stay above it
    instead of receiving their own copy of the parse: each text is parsed
    once per row, not once per predicate.
    """
    return F.when(F.spark_partition_id() >= 0, parsed)


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Name of the member that marks the end of a text; no text can foresee it.
_END = f"end_{uuid.uuid4().hex}"


def with_object(df: DataFrame, text: str, members: str, name: str) -> DataFrame:
    """Adds ``name``: the listed members of a text that is one JSON object,
    NULL for any other text.

    Spark's parser ignores what follows a complete value.  The text is
    therefore parsed as the first of two elements of an array, and counts only
    if the array has exactly these two: whatever else the text holds would
    break the array or add elements to it.
    """
    whole = F.concat(F.lit("["), F.col(text), F.lit(f',{{"{_END}":1}}]'))
    parsed = parse_once(F.from_json(whole, f"array<struct<{members}, {_END}: int>>", _STRICT))
    body = F.get("_parsed", F.lit(0))
    complete = (F.size("_parsed") == 2) & (F.get("_parsed", F.lit(1)).getField(_END) == 1) & body.isNotNull()
    return df.select("*", parsed.alias("_parsed")).select(
        *[F.col(f"`{c}`") for c in df.columns], F.when(complete, body).alias(name))


def node(v: Column, path: str) -> Column:
    """Sub-value at a JSON path, as Variant.

    SQL NULL when the path is absent (or ``v`` is not an object); a JSON
    ``null`` stays a non-NULL Variant null.
    """
    return F.variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    """True when the Variant is a JSON object (``{}`` included)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def kind(v: Column) -> Column:
    """JSON type name of a scalar node: STRING, BIGINT, DOUBLE, VOID, ...

    Integers of any width report BIGINT; numbers with a fraction DECIMAL or
    DOUBLE.  Use it on leaves only -- on an object it walks the subtree.
    """
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == F.lit("STRING"), F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(kind(v) == F.lit("BIGINT"), F.lit(False))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def compact_text(v: Column) -> Column:
    """Compact JSON text of a node (no white space between tokens)."""
    return F.to_json(v)


def as_text(v: Column, path: str = "$") -> Column:
    """Value as text: strings unquoted, numbers in their JSON form, NULL for
    JSON null, missing paths and values that have no text form."""
    return F.try_variant_get(v, path, "string")


def as_type(v: Column, path: str, sql_type: str) -> Column:
    """Value cast to ``sql_type`` whether it was sent quoted or bare; NULL
    when absent, JSON null or not convertible."""
    return F.try_variant_get(v, path, sql_type)
