"""Column expressions over semi-structured (VARIANT) values.

Schemaless records are held as ``map<string, variant>`` so that key names stay
exact data (case, inner and trailing spaces) and key *presence* stays visible:
a key holding JSON ``null`` is present, with a variant null as its value,
while an absent key has no entry at all.

Each rule is written once as SQL expression text over a value expression
(``*_sql`` functions) and exposed as a ``Column``.  Building a rule from SQL
text costs one JVM call instead of dozens, which matters for record jobs
that apply the same rule to many keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds of JSON values, as reported by value_kind().
KINDS = ("string", "list", "null", "number", "boolean", "object")


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def key_sql(rec: str, key: str) -> str:
    """SQL text for the value of ``key`` in the record map column ``rec``."""
    return f"`{rec}`[{sql_literal(key)}]"


def value_kind_sql(v: str) -> str:
    t = f"schema_of_variant({v})"
    return (f"CASE WHEN {v} IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN {t} = 'STRING' THEN 'string' WHEN {t} = 'VOID' THEN 'null' "
            f"WHEN startswith({t}, 'ARRAY') THEN 'list' WHEN {t} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN startswith({t}, 'OBJECT') THEN 'object' ELSE 'number' END")


def string_or_null_sql(v: str) -> str:
    return f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN try_variant_get({v}, '$', 'string') END"


def scalar_text_sql(v: str) -> str:
    t = f"schema_of_variant({v})"
    return (f"CASE WHEN NOT (startswith({t}, 'ARRAY') OR startswith({t}, 'OBJECT') OR {t} = 'VOID') "
            f"THEN try_variant_get({v}, '$', 'string') END")


def element_texts_sql(v: str) -> str:
    return (f"transform(try_variant_get({v}, '$', 'array<variant>'), "
            f"x -> CASE WHEN is_variant_null(x) THEN 'null' ELSE try_variant_get(x, '$', 'string') END)")


def as_text_list_sql(v: str) -> str:
    t = f"schema_of_variant({v})"
    return (f"CASE WHEN {v} IS NULL OR {t} = 'VOID' THEN CAST(NULL AS ARRAY<STRING>) "
            f"WHEN startswith({t}, 'ARRAY') THEN try_variant_get({v}, '$', 'array<string>') "
            f"WHEN startswith({t}, 'OBJECT') THEN array(to_json({v})) "
            f"ELSE array(try_variant_get({v}, '$', 'string')) END")


def flatten_text_sql(v: str, sep: str = " ") -> str:
    t = f"schema_of_variant({v})"
    return (f"CASE WHEN {v} IS NULL OR {t} = 'VOID' THEN CAST(NULL AS STRING) "
            f"WHEN startswith({t}, 'ARRAY') THEN array_join(try_variant_get({v}, '$', 'array<string>'), "
            f"{sql_literal(sep)}) ELSE try_variant_get({v}, '$', 'string') END")


def value_kind(v: Column) -> Column:
    """'string', 'list', 'null', 'number', 'boolean' or 'object'; SQL null when absent."""
    t = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "VOID", F.lit("null"))
            .when(t.startswith("ARRAY"), F.lit("list"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lit("number")))


def is_json_null(v: Column) -> Column:
    """True for a present JSON null, false for any other present value."""
    return F.is_variant_null(v)


def string_or_null(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_text_list(v: Column) -> Column:
    """A value as a list of strings: a list keeps its elements in order, a
    scalar becomes a one-element list, and JSON null or absence gives null."""
    t = F.schema_of_variant(v)
    return (F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("array<string>"))
            .when(t.startswith("ARRAY"), F.try_variant_get(v, "$", "array<string>"))
            .when(t.startswith("OBJECT"), F.array(F.to_json(v)))
            .otherwise(F.array(F.try_variant_get(v, "$", "string"))))


def flatten_text(v: Column, sep: str = " ") -> Column:
    """A value as one string: list elements joined by ``sep``, scalars as text.

    JSON null or absence gives null.  Objects give their JSON text.
    """
    t = F.schema_of_variant(v)
    return (F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("string"))
            .when(t.startswith("ARRAY"),
                  F.array_join(F.try_variant_get(v, "$", "array<string>"), sep))
            .otherwise(F.try_variant_get(v, "$", "string")))


def json_text(v: Column) -> Column:
    """The value's JSON text, with list elements and object keys as parsed."""
    return F.to_json(v)


# Rules applied to one key of a record map column, built from SQL text.

def key_kind(rec: str, key: str) -> Column:
    return F.expr(value_kind_sql(key_sql(rec, key)))


def key_string(rec: str, key: str) -> Column:
    """The key's value when it is a JSON string, else null."""
    return F.expr(string_or_null_sql(key_sql(rec, key)))


def key_text(rec: str, key: str, sep: str = " ") -> Column:
    """The key's value as text, list elements joined by ``sep``; null when absent or JSON null."""
    return F.expr(flatten_text_sql(key_sql(rec, key), sep))


def key_text_list(rec: str, key: str) -> Column:
    """The key's value as a list of strings; null when absent or JSON null."""
    return F.expr(as_text_list_sql(key_sql(rec, key)))


def column_kind(col: str) -> Column:
    return F.expr(value_kind_sql(f"`{col}`"))


def column_scalar_text(col: str) -> Column:
    return F.expr(scalar_text_sql(f"`{col}`"))


def column_element_texts(col: str) -> Column:
    return F.expr(element_texts_sql(f"`{col}`"))
