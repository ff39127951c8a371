"""Strict JSON handling for record-list payloads, as JVM-side column expressions.

A record list stores one JSON text per element. A payload is *parsable* only
when it is exactly one JSON value under strict rules: double-quoted names and
strings, no NaN or Infinity literals, no single quotes, and nothing but JSON
whitespace around the value. Spark's ``from_json`` enforces most of this with
the options below, but it stops reading after the first complete value, so
the text is also parsed inside two wrappers that make trailing text an error
(see ``strict_single_value``). Everything stays inside Catalyst and its
generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parser options that make from_json reject non-standard JSON.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

# JSON whitespace is exactly space, tab, line feed and carriage return.
_EDGE_WS = r"^[ \t\n\r]+|[ \t\n\r]+$"
# Top-level fields of a record payload. Each is parsed as a variant so that the
# JSON type of the value (string, number, boolean, null, object, array) is kept.
RECORD_FIELDS = ("id", "text", "label")


def _trimmed(payload: Column) -> Column:
    return F.regexp_replace(payload, _EDGE_WS, "")


def strict_single_value(trimmed: Column) -> Column:
    """True when the text is exactly one strict JSON value (surrounding whitespace already removed).

    ``from_json`` stops after the first complete value, so the text is parsed
    inside two wrappers. Inside ``[ ... ]`` anything after the value must be
    a comma (giving a second element) or a closing bracket; inside
    ``{"v": ... }`` a closing bracket is an error. Requiring exactly one
    element from the first and a clean parse of the second leaves no room
    for trailing text, at any nesting depth.
    """
    in_array = F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), "array<string>", STRICT_JSON_OPTIONS)
    in_object = F.from_json(F.concat(F.lit('{"v":'), trimmed, F.lit("}")), "v string, _corrupt string", STRICT_JSON_OPTIONS)
    return (
        F.coalesce(F.size(in_array) == 1, F.lit(False))
        & in_object.isNotNull()
        & in_object["_corrupt"].isNull()
    )


def parse_payloads(df: DataFrame, payload: str = "payload", fields=RECORD_FIELDS, out: str = "_p") -> DataFrame:
    """Add a struct column ``out`` describing each payload.

    Fields of the struct:
      kind   'object', 'array', 'scalar' or 'invalid' (invalid = not strict JSON)
      one variant per name in ``fields``: that top-level key's value, SQL null when absent

    The work is split over projections so that the trimmed text and the
    parsed object are computed once per row, and later filters cannot pull
    the parse into their own condition.
    """
    # As in any JSON reader, the last of several members with one name counts, at every depth.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    schema = ", ".join(f"`{f}` variant" for f in fields) + ", _corrupt string"
    t = df.withColumn("_jt", _trimmed(F.col(payload)))
    t = t.select(*df.columns, "_jt", strict_single_value(F.col("_jt")).alias("_jv"), F.substring("_jt", 1, 1).alias("_jf"))
    t = t.select(
        *df.columns,
        "_jv",
        "_jf",
        F.when(F.col("_jv") & (F.col("_jf") == "{"), F.from_json(F.col("_jt"), schema, STRICT_JSON_OPTIONS)).alias("_jo"),
    )
    ok_object = F.col("_jo").isNotNull() & F.col("_jo._corrupt").isNull()
    kind = (
        F.when(~F.col("_jv"), "invalid")
        .when(F.col("_jf") == "{", F.when(ok_object, "object").otherwise("invalid"))
        .when(F.col("_jf") == "[", "array")
        .otherwise("scalar")
    )
    t = t.select(*df.columns, kind.alias("_jk"), "_jo")
    parsed = F.struct(
        F.col("_jk").alias("kind"), *[F.when(F.col("_jk") == "object", F.col("_jo")[f]).alias(f) for f in fields]
    )
    # Emitting the result through a one-row generator keeps later filters on
    # it above this point: pushed below, the optimizer would inline the whole
    # parse into the filter condition, several times over.
    return t.select(*df.columns, F.inline(F.array(F.struct(parsed.alias(out)))))


def variant_kind(v: Column) -> Column:
    """JSON type of a variant: string, number, boolean, null, object, array; null if absent."""
    t = F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", "string")
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL"), "number")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t == "OBJECT", "object")
        .when(t == "ARRAY", "array")
        .otherwise("other")
    )


# A string (kept), or an object or array that holds no further one.
_INNERMOST = r'("(?:[^"\\]|\\.)*+")|[{\[](?:[^{}\[\]"]++|"(?:[^"\\]|\\.)*+")*+[}\]]'
#: Levels of nested objects and arrays that are told from the record's own members.
NESTING = 4


def number_text(payload: Column, name: str, v: Column) -> Column:
    """The digits of a top-level number exactly as the payload spells them.

    Nested objects and arrays are taken out from the inside first. Then ``"name":``
    followed by a number is a member of the record, as a quote inside a string
    is always escaped. Of several the last counts.
    """
    own = F.regexp_replace(payload, r"^\s*\{", "")
    for _ in range(NESTING):
        own = F.regexp_replace(own, _INNERMOST, "$1")
    spelled = F.regexp_extract_all(own, F.lit(rf'(?<!\\)"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(spelled, lambda s: s.try_cast("double") == F.variant_get(v, "$", "double"))
    return F.get(same, F.size(same) - 1)


def variant_text(v: Column, k: Column | None = None, number: Column | None = None) -> Column:
    """A string value unescaped; any other value as compact JSON text; JSON null as SQL null.

    ``k`` is the value's kind when already computed, ``number`` the text to give for a number.
    """
    k = variant_kind(v) if k is None else k
    if number is not None:
        return F.when(k == "number", F.coalesce(number, F.to_json(v))).otherwise(variant_text(v, k))
    return (
        F.when(k == "string", F.variant_get(v, "$", "string"))
        .when(k == "null", F.lit(None).cast("string"))
        .otherwise(F.to_json(v))
    )


# A decimal number as text: optional sign, digits with optional fraction, optional exponent.
NUMERIC_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def truncated_binary(d: Column) -> Column:
    """0 or 1 when the number truncates toward zero to that value, else null."""
    return (
        F.when((d > -1) & (d < 1), F.lit(0))
        .when((d >= 1) & (d < 2), F.lit(1))
        .otherwise(F.lit(None).cast("int"))
    )


def text_label(s: Column) -> Column:
    """Label from text: trimmed, a finite decimal number, truncated toward zero to 0 or 1."""
    t = F.regexp_replace(s, r"^\s+|\s+$", "")
    d = F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))
    return truncated_binary(d)


def variant_label(v: Column, k: Column | None = None) -> Column:
    """Label from a JSON value: a number or numeric string truncating to 0 or 1; booleans are invalid."""
    k = variant_kind(v) if k is None else k
    return (
        F.when(k == "number", truncated_binary(F.variant_get(v, "$", "double")))
        .when(k == "string", text_label(F.variant_get(v, "$", "string")))
        .otherwise(F.lit(None).cast("int"))
    )
