"""Strict reading of raw JSON request bodies with Spark's VARIANT type.

``try_parse_json`` rejects malformed text and repeated keys but stops after the first
complete value, so ``{"a": 1} junk`` would parse.  :func:`single_json_value` closes
that gap by parsing the body again inside an array and an object.
All of this stays in the JVM: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def single_json_value(body: Column | str) -> Column:
    """True when the body is one complete JSON value with nothing after it.

    Only such a body parses both as the one element of an array and as the value of a field.
    """
    element = F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), _col(body), F.lit("}")))
    return element.isNotNull() & field.isNotNull()


def parsed_columns(body: Column | str) -> list[Column]:
    """``_json`` (the parsed value or NULL) and ``_single`` (nothing trails it), to project once.

    Projecting these as columns, and deriving :func:`object_of` and :func:`is_json`
    from them, keeps the parse and the trailing-content scan to one evaluation per
    row however many fields are read afterwards.
    """
    return [F.try_parse_json(_col(body)).alias("_json"), single_json_value(body).alias("_single")]


def object_of(parsed: Column, single: Column) -> Column:
    """The parsed value when it is exactly one JSON object, else NULL."""
    ok = F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT")) & single
    return F.when(F.coalesce(ok, F.lit(False)), parsed)


def is_json(parsed: Column, single: Column) -> Column:
    """True when the body was exactly one well-formed JSON value."""
    return F.coalesce(parsed.isNotNull() & single, F.lit(False))


def with_object(df: DataFrame, body: str, name: str = "obj") -> DataFrame:
    """``df`` without ``body`` but with ``name``: the body as a JSON object or NULL.

    The body is parsed and scanned once per row, in its own projection.
    """
    keep = [c for c in df.columns if c != body]
    staged = df.select(*keep, *parsed_columns(body))
    return staged.select(*keep, object_of(F.col("_json"), F.col("_single")).alias(name))


def parses(body: Column | str) -> Column:
    """True when the body is exactly one well-formed JSON value of any kind."""
    v = F.try_parse_json(_col(body))
    return F.coalesce(v.isNotNull() & single_json_value(body), F.lit(False))


def field_type(obj: Column, name: str) -> Column:
    """The JSON type of field ``name`` (``STRING``, ``BIGINT``, ``VOID`` …); NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{name}", "variant"))


def string_field(obj: Column, name: str) -> Column:
    """Field ``name`` when it is a JSON string; NULL when absent, null or another type."""
    return F.when(field_type(obj, name) == "STRING", F.try_variant_get(obj, f"$.{name}", "string"))


def field_as_text(obj: Column, name: str) -> Column:
    """Field ``name`` as text: strings as they are, numbers and booleans spelled out."""
    return F.try_variant_get(obj, f"$.{name}", "string")


def is_falsy(obj: Column, name: str) -> Column:
    """True when field ``name`` is absent, null, ``""``, ``false`` or zero.

    These are the values a browser-side ``!value`` test treats as missing; a blank
    string such as ``"   "`` is present.
    """
    kind = field_type(obj, name)
    numeric = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
    as_double = F.try_variant_get(obj, f"$.{name}", "double")
    falsy = (
        kind.isNull()
        | (kind == "VOID")
        | ((kind == "STRING") & (F.try_variant_get(obj, f"$.{name}", "string") == ""))
        | ((kind == "BOOLEAN") & ~F.try_variant_get(obj, f"$.{name}", "boolean"))
        | (numeric & (as_double == 0))
    )
    return F.coalesce(falsy, F.lit(True))


def field_columns(obj: Column, names: list[str]) -> list[Column]:
    """For each field, ``_t_<name>`` (its JSON type) and ``_v_<name>`` (its value as text).

    Projected once, these let any number of rules look at a field without reading it
    from the variant again; see :func:`falsy_from` and :func:`string_from`.
    """
    cols = []
    for name in names:
        cols.append(field_type(obj, name).alias(f"_t_{name}"))
        cols.append(field_as_text(obj, name).alias(f"_v_{name}"))
    return cols


_NUMERIC = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def falsy_from(name: str) -> Column:
    """:func:`is_falsy` for a field staged by :func:`field_columns`."""
    kind, text = F.col(f"_t_{name}"), F.col(f"_v_{name}")
    falsy = (
        kind.isNull()
        | (kind == "VOID")
        | ((kind == "STRING") & (text == ""))
        | ((kind == "BOOLEAN") & (text == "false"))
        | (kind.rlike(_NUMERIC) & (text.cast("double") == 0))
    )
    return F.coalesce(falsy, F.lit(True))


def string_from(name: str) -> Column:
    """:func:`string_field` for a field staged by :func:`field_columns`."""
    return F.when(F.col(f"_t_{name}") == "STRING", F.col(f"_v_{name}"))
