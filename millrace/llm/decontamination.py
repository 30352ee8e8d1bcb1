"""Benchmark questions in documents, found also when their numbers, names or units were changed.

Texts become templates: numbers, names within sentences and units turn into typed placeholders. Windows
of five template words are matched by hash. A document that holds four fifths of a question's windows
is a candidate; then the words behind the placeholders are compared: a question with other
values is the same one only if each old value has one new value throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from millrace.llm.columns import bound, windows, word_array
from millrace.llm.stored import stored
from millrace.sources.tables import read_table

WINDOW, PERCENT = 5, 80
_NAME, _NUMBER, _UNIT = "\x01", "\x02", "\x03"
_PLACE, _WHOLE = ["text_key", "item_id", "occurrence"], -1
#: Units that may follow a number.
UNITS = (
    "mm|cm|m|km|inch|inches|feet|foot|miles?|mg|g|kg|tons?|ml|l|litres?|liters?|seconds?|minutes?|hours?|days?|weeks?"
    "|months?|years?|percent|dollars?|euros?|pounds?|cents?|degrees?"
)


def _marked(text: Column) -> Column:
    """The text without signs, with a mark before each capitalised word that begins no sentence."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;]\x20)(?=\p{Lu}\p{Ll})", _NAME)
    return F.regexp_replace(named, r"[^\p{L}\p{N}\s\x01]+", "")


def _template(marked: Column) -> Column:
    names = F.regexp_replace(marked, _NAME + r"[^\s]+", _NAME)
    numbers = F.regexp_replace(names, r"[^\s]*\p{N}[^\s]*", _NUMBER)
    return F.lower(F.regexp_replace(numbers, rf"(?<={_NUMBER}\x20)(?i:{UNITS})(?=\s|$)", _UNIT))


def _hashes(text: Column) -> Column:
    return F.array_distinct(windows(word_array(_template(_marked(text))), WINDOW))


def _slots(text: Column, prefix: str) -> Column:
    """Template windows with their places and the original words behind their placeholders."""
    marked = _marked(text)
    found = bound(
        word_array(F.lower(marked)),
        lambda own: F.transform(
            windows(word_array(_template(marked)), WINDOW),
            lambda h, i: F.struct(h.alias("window"), i.alias("place"), F.slice(own, i + 1, F.lit(WINDOW)).alias(prefix)),
        ),
    )
    return F.explode(found)


def _occurrences(met: DataFrame) -> DataFrame:
    """Words behind placeholders for each occurrence of an item in a text, and for the whole text.

    ``met`` has all pairs of equal windows. A window of the text belongs to one place of the item: that
    whose distance most windows share, those with unchanged words twice. An occurrence goes on while the
    item's places rise, so words put in between don't end it. ``covered`` counts its distinct windows.
    """
    pair = ["text_key", "item_id"]
    aligned = Window.partitionBy(*pair, F.col("at") - F.col("place"))
    met = met.withColumn("weight", F.sum(F.when(F.col("was") == F.col("now"), 2).otherwise(1)).over(aligned))
    best = met.groupBy(*pair, "at").agg(F.max(F.struct("weight", "place", "window", "was", "now")).alias("m"))
    along = Window.partitionBy(*pair).orderBy("at")
    again = F.coalesce(F.col("m.place") <= F.lag("m.place").over(along), F.lit(False)).cast("int")
    best = best.withColumn("again", again).withColumn("number", F.sum("again").over(along))
    best = best.select(*pair, "m", F.explode(F.array(F.lit(_WHOLE).cast("long"), "number")).alias("occurrence"))
    slots = F.filter(F.arrays_zip("m.was", "m.now"), lambda v: v["was"].rlike(rf"^{_NAME}|\p{{N}}"))
    return best.groupBy(*_PLACE).agg(
        F.count_distinct("m.window").alias("covered"), F.flatten(F.collect_list(slots)).alias("values")
    )


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it holds.

    ``share`` is the part of the item's windows found in the document, ``changed`` the number of
    different values behind placeholders where the fewest differ, and ``text_key`` a hash of the document's
    text. Items of fewer than five words, null and empty texts match nothing. Repeated rows count once. An
    item is left out as another question if its changed values map one to one in most places neither in
    the whole document nor in any single occurrence.
    """
    items = benchmark.where("text is not null").select("item_id", F.explode(_hashes(F.col("text"))).alias("window"))
    items = stored(items.distinct(), "benchmark-windows")
    sizes = items.groupBy("item_id").agg(F.count("*").alias("n"))
    # Read back with its true size: Spark broadcasts the benchmark if it is small and shuffles otherwise.
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text, F.length(text)).alias("text_key"), text.alias("text"))
    met = keyed.select("doc_id", "text_key", F.explode(_hashes(F.col("text"))).alias("window")).join(items, "window")
    met = met.distinct().groupBy("doc_id", "text_key", "item_id").agg(F.count("*").alias("met"))
    pairs = met.join(sizes, "item_id").where(f"100 * met >= {PERCENT} * n").select(
        "doc_id", "text_key", "item_id", (F.col("met") / F.col("n")).alias("share")
    )
    pairs = stored(pairs, "benchmark-candidates")
    texts = keyed.select("text_key", "text").join(pairs.select("text_key").distinct(), "text_key").dropDuplicates(["text_key"])
    own = pairs.select("text_key", "item_id").distinct().join(texts, "text_key")
    own = own.select("text_key", "item_id", _slots(F.col("text"), "now").alias("d")).select(
        "text_key", "item_id", "d.window", "d.now", F.col("d.place").alias("at")
    )
    asked = benchmark.select("item_id", _slots(F.col("text"), "was").alias("b")).select("item_id", "b.*")
    places = _occurrences(own.join(asked, ["item_id", "window"])).join(sizes.withColumnRenamed("n", "size"), "item_id")
    values = places.select(*_PLACE, "covered", "size", F.explode_outer("values").alias("v"))
    values = values.groupBy(*_PLACE, "covered", "size", "v.was", "v.now").agg(F.count("*").alias("n"))
    values = values.groupBy(*_PLACE, "covered", "size", "was").agg(
        F.max("n").alias("main"), F.sum("n").alias("n"), F.max(F.struct("n", "now"))["now"].alias("now")
    )
    same = values.groupBy(*_PLACE, "covered", "size").agg(
        F.sum("main").alias("main"), F.sum("n").alias("n"), F.count_if(F.col("was") != F.col("now")).alias("changed")
    )
    same = same.where(f"2 * main >= n and (occurrence = {_WHOLE} or 100 * covered >= {PERCENT} * size)")
    same = same.groupBy("text_key", "item_id").agg(F.min("changed").alias("changed"))
    return pairs.join(same, ["text_key", "item_id"]).select("doc_id", "item_id", "share", "changed", "text_key")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item; all columns stay."""
    leaks = stored(contaminated(docs, benchmark).select("text_key").distinct(), "benchmark-leaks")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.join(leaks, F.xxhash64(text, F.length(text)) == leaks["text_key"], "left_anti")


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """All ``documents`` that hold an item of ``benchmark``."""
    return contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
