"""Credentials in texts, told apart by how widely each value is copied.

Pattern matches give candidates. Their hashes are counted over the whole corpus by distinct source:
an example key from a manual turns up in many places, a live one with its owner and a few others.
Copies of one text count for one source, however many have them. Random-looking words without any
telling name around them count as secrets only if they aren't such examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.llm.columns import bound
from millrace.llm.stored import stored
from millrace.sources.tables import read_table

#: Kinds in order of listing: pattern, group of the value, least characters of the value.
KINDS = {
    "assign": (
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "random": (r"[A-Za-z0-9_-]{24,}", 0, 24),
}
#: A value found in more sources than this is an example that people copy.
OWNERS = 9


def _matches(text: Column, kind: str) -> Column:
    """Spans of one kind, leftmost first: matches and the gaps between them add up to positions."""
    pattern, group, least = KINDS[kind]

    def placed(found: Column) -> Column:
        rows = F.arrays_zip(
            F.transform(F.split(text, pattern, -1), lambda x: F.length(x)).alias("gap"),
            F.transform(found, lambda x: F.length(x)).alias("size"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        )
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,value:long>>").alias("spans"))

        def step(done: Column, x: Column) -> Column:
            begin = done["at"] + x["gap"]
            end = begin + F.coalesce(x["size"], F.lit(0))
            span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), F.xxhash64(x["value"]).alias("value"))
            fits = F.coalesce(F.length(x["value"]) >= least, F.lit(False))
            if kind == "random":
                fits = fits & x["value"].rlike("[0-9]") & x["value"].rlike("[A-Z]") & x["value"].rlike("[a-z]")
            return F.struct(
                end.alias("at"), F.when(fits, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans")
            )

        return F.aggregate(rows, start, step, lambda done: done["spans"])

    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:long>>")
    return bound(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none)
    )


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of each document (doc_id, text, source) as ``named`` and ``random`` spans.

    A span has kind, start, end (code points, end exclusive), a hash of its value and ``sources``, the
    number of sources that hold the value anywhere in the corpus, where texts that differ at most in
    case and blanks count for the first of their sources. ``named`` has every match of the three telling
    patterns; ``random`` only values that aren't widely copied, apart from named ones.
    ``text_key`` is a hash of the text. Null and empty texts have no spans. Rows without a source count
    as one source. Repeated rows give repeated results.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    scanned = stored(
        docs.select(
            "doc_id",
            F.xxhash64(text, F.length(text)).alias("text_key"),
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
            F.xxhash64(F.lower(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")))).alias("copy"),
            F.concat(*(_matches(text, kind) for kind in KINDS)).alias("spans"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "secret-candidates",
    )
    each = scanned.select("row", "source", "copy", F.explode("spans").alias("s"))
    owners = each.groupBy(F.col("s.value").alias("value"), "copy").agg(F.min("source").alias("source"))
    owners = owners.groupBy("value", "source").agg(F.lit(1).alias("one"))
    owners = owners.groupBy("value").agg(F.count("*").alias("sources"))
    known = each.withColumn("value", F.col("s.value")).join(owners, "value")
    found = known.groupBy("row").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("s.start").alias("start"),
                    F.array_position(F.array(*map(F.lit, KINDS)), F.col("s.kind")).alias("order"),
                    F.col("s.end").alias("end"),
                    F.col("s.kind").alias("kind"),
                    "value",
                    "sources",
                )
            )
        ).alias("found")
    )
    named = F.filter("found", lambda s: s["kind"] != "random")
    alone = F.filter(
        "found",
        lambda s: (s["kind"] == "random")
        & (s["sources"] <= OWNERS)
        & ~F.exists("named", lambda n: (n["start"] < s["end"]) & (s["start"] < n["end"])),
    )
    none = F.expr("filter(found, s -> false)")
    found = found.withColumn("named", named).withColumn("random", F.coalesce(alone, none)).drop("found")
    return scanned.select("row", "doc_id", "text_key").join(found, "row", "left").drop("row")


def _listed(spans: Column) -> Column:
    texts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.coalesce(F.array_join(texts, ","), F.lit(""))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret that isn't widely copied replaced by ``[secret]``.

    Widely copied examples stay. All rows and columns stay as well, and ``n_chars`` follows the text
    where there is such a column.
    """
    spans = secret_spans(docs).where("named is not null")
    live = F.filter(F.concat("named", "random"), lambda s: s["sources"] <= OWNERS)
    spans = stored(
        spans.select("text_key", F.sort_array(live).alias("_secret_spans")).where("size(_secret_spans) > 0").dropDuplicates(["text_key"]),
        "secret-spans",
    )

    def step(done: Column, s: Column) -> Column:
        cut = F.col("text").substr(done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.when(s["end"] <= done["at"], done).otherwise(
            F.struct(
                s["end"].alias("at"),
                F.concat(done["out"], cut, F.when(s["start"] >= done["at"], F.lit("[secret]")).otherwise(F.lit(""))).alias("out"),
            )
        )

    clean = F.aggregate(
        "_secret_spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        step,
        lambda done: F.concat(done["out"], F.col("text").substr(done["at"] + 1, F.length("text"))),
    )
    key = F.xxhash64(F.coalesce("text", F.lit("")), F.length(F.coalesce("text", F.lit(""))))
    joined = docs.withColumn("_secret_text", key).join(spans.withColumnRenamed("text_key", "_secret_text"), "_secret_text", "left")
    text = F.when(F.col("_secret_spans").isNull(), F.col("text")).otherwise(clean)
    joined = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_secret_spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secret spans of all ``documents``, listed and counted by kind."""
    found = secret_spans(read_table(spark, tables, "documents"))

    def count(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("named", lambda s: s["kind"] == kind)), F.lit(0)).cast("long")

    every = F.sort_array(F.concat("named", "random"))
    copied = F.coalesce(F.size(F.filter("named", lambda s: s["sources"] > OWNERS)), F.lit(0)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_listed(F.col("named")), 256).alias("base_sha256"),
        _listed(every).alias("spans"),
        copied.alias("n_copied"),
    )
