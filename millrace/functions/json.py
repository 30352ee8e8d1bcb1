"""Strict JSON decoding of a text column into typed fields.

Spark's ``from_json`` is forgiving in ways a declared record type must not be: it renders any
JSON token (a number, an object) as text for a string field, and it reads an integer as
seconds since the epoch or a bare date for a timestamp field. Here every declared field is
first parsed as VARIANT, which keeps the JSON token's own type, and then converted only when
that type fits: a string field takes JSON strings only, integer fields JSON integers that fit,
double fields any JSON number, timestamp fields ISO-8601 text (``iso_instant``). A missing,
null or mistyped field is NULL; field names match case-sensitively; unknown fields are
ignored. Because no field can fail to parse, the parsed struct is NULL only when the line is not
one JSON object, which gives a malformed flag without a second parse.

Decoding is two steps: ``parse_fields`` (one parse per line) and ``typed_fields`` (reads the
parsed struct), emitted through ``typed_rows``. ``decode_json_frame`` keeps them apart so that
Spark parses each line once, not once per field or once more for a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.numbers import DECIMAL_TEXT, truncate_decimal_text
from millrace.functions.time import iso_instant

_END = "_end_of_line"
_INTEGER = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER = _INTEGER + ("DOUBLE", "FLOAT")


def _as_schema(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T.StructType.fromDDL(schema)


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMBER) | kind.startswith("DECIMAL")


def _variant_string(v: Column) -> Column:
    """The field's text when the JSON token is a string, else NULL."""
    return F.when(_kind(v) == "STRING", F.variant_get(v, "$", "string"))


def parse_fields(value: Column | str, schema: T.StructType | str) -> Column:
    """Parse JSON text once into a struct holding each declared field as VARIANT; NULL when the
    text is not exactly one JSON object.

    Spark's parser stops after the first JSON value and ignores what follows. So the text is read
    as the first element of an array that ends in a mark: anything after the object moves the mark
    or breaks the array.
    """
    col = (F.col(value) if isinstance(value, str) else value).cast("string")
    fields = [T.StructField(f.name, T.VariantType()) for f in _as_schema(schema).fields]
    rows = T.ArrayType(T.StructType([*fields, T.StructField(_END, T.StringType())]))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), col, F.lit(f',{{"{_END}":"{_END}"}}]')), rows, options)
    alone = F.transform(F.array(parsed), lambda a: F.when((F.size(a) == 2) & (F.get(a, F.lit(1))[_END] == _END), F.get(a, F.lit(0))))
    return F.get(alone, F.lit(0))


def _element_fits(kind: Column, dtype: T.DataType) -> Column:
    """Whether the common JSON type of an array's elements is the declared one; VOID: no elements."""
    if isinstance(dtype, T.StringType):
        fits = kind == "STRING"
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        fits = _is_number(kind)
    else:
        fits = kind.isin(*_INTEGER)
    return fits | (kind == "VOID")


def _typed(raw: Column, dtype: T.DataType) -> Column:
    kind = _kind(raw)
    if isinstance(dtype, T.StringType):
        return _variant_string(raw)
    if isinstance(dtype, T.TimestampType):
        return iso_instant(_variant_string(raw))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(kind.isin(*_INTEGER), F.try_variant_get(raw, "$", dtype.simpleString()))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(_is_number(kind), F.try_variant_get(raw, "$", dtype.simpleString()))
    if isinstance(dtype, T.BooleanType):
        return F.when(kind == "BOOLEAN", F.try_variant_get(raw, "$", "boolean"))
    if isinstance(dtype, T.ArrayType):
        fits = _element_fits(F.regexp_extract(kind, "^ARRAY<(.*)>$", 1), dtype.elementType)
        return F.when(fits, F.try_variant_get(raw, "$", dtype.simpleString()))
    return F.try_variant_get(raw, "$", dtype.simpleString())


def typed_fields(parsed: Column, schema: T.StructType | str) -> list[Column]:
    """The declared fields, typed strictly, from a ``parse_fields`` struct."""
    return [_typed(parsed.getField(f.name), f.dataType).alias(f.name) for f in _as_schema(schema).fields]


def is_malformed(parsed: Column) -> Column:
    """True when the parsed text was not one JSON object."""
    return parsed.isNull()


def decode_json_frame(df: DataFrame, value: Column | str, schema: T.StructType | str, keep: list[str],
                      malformed: str | None = None) -> DataFrame:
    """``keep`` columns plus the declared fields decoded strictly from ``value``; with
    ``malformed`` also a boolean column of that name."""
    parsed = df.select(*keep, parse_fields(value, schema).alias("_json"))
    extra = [is_malformed(F.col("_json")).alias(malformed)] if malformed else []
    return parsed.select(*keep, typed_rows(typed_fields(F.col("_json"), schema) + extra))


def typed_rows(fields: list[Column]) -> Column:
    """The fields as columns of one generated row. A filter on a generated column is not
    pushed below the generator, so a later ``where`` on a decoded field cannot pull the JSON
    parse into the filter and run it a second time."""
    return F.inline(F.array(F.struct(*fields)))


def conformed_fields(parsed: Column, schema: T.StructType | str) -> list[Column]:
    """Each field converted to its declared type from whatever JSON type it holds: a JSON
    number, or a string spelling a decimal number, converts to a numeric field (truncated
    toward zero for integer fields); a string field keeps only JSON strings; anything else,
    a missing field or a malformed line gives NULL."""
    out = []
    for f in _as_schema(schema).fields:
        raw = parsed.getField(f.name)
        dtype = f.dataType
        if isinstance(dtype, T.StringType):
            out.append(_variant_string(raw).alias(f.name))
            continue
        text = F.trim(_variant_string(raw))
        from_number = F.when(_is_number(_kind(raw)), F.try_variant_get(raw, "$", dtype.simpleString()))
        if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
            from_text = truncate_decimal_text(text, dtype)
        else:
            from_text = F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))
        out.append(F.coalesce(from_number, from_text).cast(dtype).alias(f.name))
    return out
