"""Decoders that turn raw feeds into typed records.

Each decoder is a ``DataFrame -> DataFrame`` projection, so it runs unchanged on a stream or
a table and Catalyst prunes the fields a later step does not use. Line decoders keep the
feed's ``seq``, ``batch`` and ``arrived`` columns when present and add ``ok``; lines that are
not ok can be routed to a quarantine with their raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.json import conformed_fields, decode_json_frame, parse_fields, typed_rows
from millrace.functions.numbers import float_number, strict_integer
from millrace.functions.text import token, tokens

# Declared record types.
CAR_SCHEMA = (
    "Name string, Miles_per_Gallon double, Cylinders bigint, Displacement double, "
    "Horsepower bigint, Weight_in_lbs bigint, Acceleration double, Year string, Origin string"
)
PURCHASE_SCHEMA = "id string, time timestamp, item string, quantity int"
PLAYER_SCHEMA = "band bigint, guitars array<bigint>, id bigint, name string"
QUOTE_SCHEMA = "company string, date date, value double"
QUOTE_DATE_FORMAT = "MMM d yyyy"

LINE_META = ("seq", "batch", "arrived")


def _meta(df: DataFrame, wanted: tuple[str, ...] = LINE_META) -> list[str]:
    return [c for c in wanted if c in df.columns]


def decode_json_lines(lines: DataFrame, schema: str | T.StructType, keep: tuple[str, ...] = (), value: str = "value") -> DataFrame:
    """Every field of each JSON line as a column, with strict types (``decode_json_frame``)."""
    keep_cols = [c for c in keep if c in lines.columns]
    return decode_json_frame(lines, F.col(value).cast("string"), schema, keep_cols)


def _chosen(schema: str, fields: tuple[str, ...]) -> T.StructType:
    """The named fields of a schema; all, if none is named."""
    return T.StructType([f for f in T.StructType.fromDDL(schema).fields if not fields or f.name in fields])


def decode_cars(lines: DataFrame, keep: tuple[str, ...] = (), fields: tuple[str, ...] = ()) -> DataFrame:
    """Car spec lines with the declared car schema; malformed lines give all-NULL rows. With ``fields``
    only those are read from the JSON text: Spark can't leave out fields of a decoded record itself."""
    return decode_json_lines(lines, _chosen(CAR_SCHEMA, fields), keep)


def conform_cars(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Car lines read with whatever JSON types they hold, converted field by field to the car
    record: numbers and numeric text convert (integers truncated), strings stay."""
    keep_cols = [c for c in keep if c in lines.columns]
    parsed = lines.select(*keep_cols, parse_fields(F.col("value"), CAR_SCHEMA).alias("_json"))
    return parsed.select(*keep_cols, typed_rows(conformed_fields(F.col("_json"), CAR_SCHEMA)))


def decode_purchases(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset"), fields: tuple[str, ...] = ()) -> DataFrame:
    """Kafka purchase records with their JSON payload decoded to id, time, item, quantity, or to those of
    them that ``fields`` names."""
    return decode_json_lines(records, _chosen(PURCHASE_SCHEMA, fields), keep)


# Validation outcomes of a purchase payload, checked in this order.
PURCHASE_REASONS = ("malformed", "missing_id", "bad_time", "missing_item", "bad_quantity")


def purchase_outcome(records: DataFrame) -> DataFrame:
    """Decoded purchases plus ``reason``: NULL when the record is valid, else the first of
    ``PURCHASE_REASONS`` that applies. Zero and negative quantities are valid."""
    decoded = decode_json_frame(records, F.col("value").cast("string"), PURCHASE_SCHEMA, list(records.columns),
                                malformed="_malformed")
    reason = (
        F.when(F.col("_malformed"), F.lit("malformed"))
        .when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("time").isNull(), F.lit("bad_time"))
        .when(F.col("item").isNull(), F.lit("missing_item"))
        .when(F.col("quantity").isNull(), F.lit("bad_quantity"))
    )
    fields = [f.name for f in T.StructType.fromDDL(PURCHASE_SCHEMA).fields]
    return decoded.select(*records.columns, *fields, reason.alias("reason"))


def decode_color_lines(lines: DataFrame) -> DataFrame:
    """``epochMillis,color`` lines: ``created`` and ``color`` when the first token is a 64-bit
    integer and the second is non-empty (further tokens ignored), else NULLs and ok false."""
    parts = tokens("value")
    millis = strict_integer(token(parts, 0), T.LongType())
    color = token(parts, 1)
    ok = F.coalesce((F.size(parts) >= 2) & millis.isNotNull() & (color != ""), F.lit(False))
    created = F.timestamp_micros(F.try_multiply(millis, F.lit(1000)))
    return lines.select(
        *_meta(lines, ("seq", "batch", "arrived")),
        F.when(ok, created).alias("created"),
        F.when(ok, color).alias("color"),
        ok.alias("ok"),
        "value",
    )


def decode_post_lines(lines: DataFrame) -> DataFrame:
    """``postType,count,storageUsed`` lines: typed when there are at least three tokens and
    the second and third are 32-bit integers (further tokens ignored), else NULLs, ok false."""
    parts = tokens("value")
    count = strict_integer(token(parts, 1), T.IntegerType())
    storage = strict_integer(token(parts, 2), T.IntegerType())
    ok = F.coalesce((F.size(parts) >= 3) & count.isNotNull() & storage.isNotNull(), F.lit(False))
    return lines.select(
        *_meta(lines),
        F.when(ok, token(parts, 0)).alias("postType"),
        F.when(ok, count).alias("count"),
        F.when(ok, storage).alias("storageUsed"),
        ok.alias("ok"),
        "value",
    )


def decode_players(lines: DataFrame) -> DataFrame:
    """Player JSON lines with the players table's schema: seq, id, name, guitars, band (plus
    batch and arrived when present)."""
    meta = _meta(lines, ("seq",))
    extra = _meta(lines, ("batch", "arrived"))
    decoded = decode_json_lines(lines, PLAYER_SCHEMA, keep=tuple(meta + extra))
    return decoded.select(*meta, "id", "name", "guitars", "band", *extra)


def decode_bands(lines: DataFrame, schema: str | T.StructType) -> DataFrame:
    """Band JSON lines decoded with ``schema`` (normally inferred by ``infer_json_schema``)."""
    meta = _meta(lines)
    return decode_json_lines(lines, schema, keep=tuple(meta))


def decode_csv_lines(lines: DataFrame, schema: str, date_format: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus the declared fields of headerless CSV lines. Quoted fields lose their quotes,
    spaces are kept, extra fields are ignored, a field that does not parse is NULL, and empty lines
    give no row."""
    fields = T.StructType.fromDDL(schema).fields
    # Spark's own double also takes text such as '5d' or '0x1p3', so numbers are read as text first.
    types = ("string" if isinstance(f.dataType, T.DoubleType) else f.dataType.simpleString() for f in fields)
    text = ", ".join(f"{f.name} {kind}" for f, kind in zip(fields, types))
    parsed = F.from_csv(F.col("value"), text, {"dateFormat": date_format, "mode": "PERMISSIVE", "escape": '"'})
    typed = [
        (float_number(F.col("_r")[f.name]) if isinstance(f.dataType, T.DoubleType) else F.col("_r")[f.name]).alias(f.name)
        for f in fields
    ]
    return lines.filter(F.col("value") != "").select(*keep, parsed.alias("_r")).select(*keep, *typed)


def decode_quotes(lines: DataFrame) -> DataFrame:
    """Headerless CSV price lines: company, ``MMM d yyyy`` date, value (see ``decode_csv_lines``)."""
    return decode_csv_lines(lines, QUOTE_SCHEMA, QUOTE_DATE_FORMAT, tuple(c for c in ("file",) if c in lines.columns))


def infer_json_schema(lines: DataFrame, value: str = "value", required: str | None = None) -> T.StructType:
    """Infer one record schema from all JSON lines, as Spark's JSON reader would: fields in
    alphabetical order, integers as bigint, fractions as double, malformed lines skipped.
    Fields of ``required`` (DDL) that no line carries are added with their declared type, so
    an empty or sparse feed still yields the fields downstream jobs read.

    The lines' schemas are merged by an aggregate on the executors; only the merged schema
    string reaches the driver.
    """
    text = F.col(value).cast("string")
    objects = lines.where(F.ltrim(text).startswith("{"))
    merged = objects.select(F.schema_of_variant_agg(F.try_parse_json(text)).alias("s")).first()
    text = merged["s"] if merged else None
    inferred = _variant_schema_to_struct(text) if text and text.startswith("OBJECT<") else T.StructType([])
    if required:
        have = set(inferred.fieldNames())
        extra = [f for f in T.StructType.fromDDL(required).fields if f.name not in have]
        inferred = T.StructType(sorted(list(inferred.fields) + extra, key=lambda f: f.name))
    return inferred


def _variant_schema_to_struct(text: str) -> T.StructType:
    parsed = _parse_variant_type(text)
    return parsed if isinstance(parsed, T.StructType) else T.StructType([])


def _parse_variant_type(text: str) -> T.DataType:
    pos = 0

    def parse() -> T.DataType:
        nonlocal pos
        if text.startswith("OBJECT<", pos):
            pos += len("OBJECT<")
            fields = []
            while not text.startswith(">", pos):
                colon = text.index(":", pos)
                name = text[pos:colon].strip().strip("`")
                pos = colon + 1
                while text[pos] == " ":
                    pos += 1
                fields.append(T.StructField(name, parse()))
                if text.startswith(", ", pos):
                    pos += 2
            pos += 1
            return T.StructType(sorted(fields, key=lambda f: f.name))
        if text.startswith("ARRAY<", pos):
            pos += len("ARRAY<")
            element = parse()
            pos += 1
            return T.ArrayType(element)
        end = pos
        depth = 0
        while end < len(text) and (depth > 0 or text[end] not in ",>"):
            if text[end] == "(":
                depth += 1
            elif text[end] == ")":
                depth -= 1
            end += 1
        name = text[pos:end].strip()
        pos = end
        if name in ("BIGINT", "INT", "SMALLINT", "TINYINT"):
            return T.LongType()
        if name in ("DOUBLE", "FLOAT") or name.startswith("DECIMAL"):
            return T.DoubleType()
        if name == "BOOLEAN":
            return T.BooleanType()
        return T.StringType()

    return parse()
