"""Verdicts on page addresses: listed rules first, then naive Bayes over the words of host and path.

Host names run words together, so each label is split by a unigram Viterbi search over words of page
titles. The addresses that rules decide are the examples from which the classifier learns.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.llm.stored import stored
from millrace.sources.tables import read_table

#: Verdict by host and path prefix; a host stands for its subdomains too, and the longest fit wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Longest label that a host name may have, and hashed token counts of the classifier.
LABEL_LETTERS, BUCKETS = 63, 1 << 14
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of an address; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _CAPITALS, _SMALL), path


def _rule(host: Column, path: Column) -> Column:
    def fits(rule: str) -> Column:
        own, _, prefix = rule.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{prefix}")

    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in sorted(RULES, key=len, reverse=True)))


def split_words(name: str, costs: dict[str, float], unknown: float) -> list[str]:
    """The likeliest words whose concatenation is ``name``; letters of no word cost ``unknown`` and stay together."""
    longest = max(map(len, costs), default=1)
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        known = (
            (best[k][0] + costs[name[k:end]], k) for k in range(max(0, end - longest), end) if name[k:end] in costs
        )
        best.append(min(known, default=(best[end - 1][0] + unknown, end - 1)))
    words, end, loose = [], len(name), ""
    while end:
        begin = best[end][1]
        if name[begin:end] in costs:
            words += [loose] * bool(loose) + [name[begin:end]]
            loose = ""
        else:
            loose = name[begin:end] + loose
        end = begin
    return [w for w in [*words, loose][::-1] if w]


def host_words(hosts: DataFrame, titles: DataFrame) -> DataFrame:
    """The words of every distinct ``host``, its last label left out unless it is the only one.

    Any word of a column ``title`` may be part of a name. Each label meets only the words that it
    contains, so the whole dictionary is never in one place. Labels of more than LABEL_LETTERS
    letters, which no real host has, stay whole.
    """
    found = titles.select(F.explode(F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}]{2,}"), F.lit(0))).alias("word"))
    counts = stored(found.groupBy("word").agg(F.count("*").alias("n")), "title-words")
    total = math.log(counts.agg(F.sum("n")).first()[0] or 1)
    parts = F.split("host", r"[._\-]+")
    own = F.when(F.size(parts) > 1, F.slice(parts, F.lit(1), F.size(parts) - 1)).otherwise(F.array("host"))
    labels = stored(hosts.select("host").distinct().select("host", F.posexplode(own).alias("at", "label")), "host-labels")
    names = labels.select("label").distinct()
    begins = names.where(F.length("label").between(2, LABEL_LETTERS)).select("label", F.explode(F.expr("sequence(1, length(label) - 1)")).alias("i"))
    inside = begins.select("label", F.explode(F.expr("transform(sequence(2, length(label) - i + 1), k -> substring(label, i, k))")).alias("word"))
    known = inside.distinct().join(counts, "word").groupBy("label").agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"))

    @F.arrow_udf("array<string>")
    def split(label: pa.Array, words: pa.Array, counts: pa.Array) -> pa.Array:
        rows = zip(label.to_pylist(), words.to_pylist(), counts.to_pylist())
        out = [split_words(x, {w: total - math.log(n) for w, n in zip(ws or (), ns or ())}, total + 3) for x, ws, ns in rows]
        return pa.array(out, pa.list_(pa.string()))

    parted = names.join(known, "label", "left").select("label", split("label", "words", "counts").alias("parts"))
    in_order = F.sort_array(F.collect_list(F.struct("at", "parts")))
    return labels.join(parted, "label").groupBy("host").agg(F.flatten(F.transform(in_order, lambda x: x["parts"])).alias("words"))


def url_verdicts(pages: DataFrame, titles: DataFrame) -> DataFrame:
    """Per page (page_id, url) its host, path, the rule that fits or null, and a verdict.

    Where no rule fits, the classifier decides; without examples, or for an address without any
    words, it follows the commoner verdict of the rules, and allows if there is none. Repeated rows
    give repeated results.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    words = stored(host_words(pages, titles), "host-words")
    of_path = F.regexp_extract_all(F.lower("path"), F.lit(r"\p{L}+|\d"), F.lit(0))
    tokens = F.concat(F.transform("words", lambda w: F.concat(F.lit("h:"), w)), F.transform(of_path, lambda w: F.concat(F.lit("p:"), w)))
    pages = pages.join(words, "host").withColumn("rule", _rule(F.col("host"), F.col("path"))).withColumn("tokens", tokens)
    listed = F.create_map(*(F.lit(x) for pair in RULES.items() for x in pair))
    blocked = (F.get(F.array(listed[F.col("rule")]), F.lit(0)) == "block").cast("int")
    examples = pages.where("rule is not null").select(blocked.alias("blocked"), "tokens")
    texts, block = examples.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    bucket = F.expr(f"pmod(xxhash64(token), {BUCKETS})")
    counts = np.ones((2, BUCKETS))
    # At most two counts for each bucket come to the driver.
    for row in examples.select("blocked", F.explode("tokens").alias("token")).groupBy("blocked", bucket.alias("b")).count().collect():
        counts[row.blocked, row.b] += row["count"]
    odds = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    prior = math.log((block + 1) / (texts - block + 1))

    @F.arrow_udf("double")
    def score(buckets: pa.Array) -> pa.Array:
        return pa.array([prior + float(odds[x].sum()) if x else prior for x in buckets.to_pylist()], pa.float64())

    learned = score(F.transform("tokens", lambda token: F.pmod(F.xxhash64(token), F.lit(BUCKETS))))
    verdict = F.coalesce(listed[F.col("rule")], F.when(learned > 0, "block").otherwise("allow"))
    return pages.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on the addresses of all ``pages``; titles of the same pages are the dictionary."""
    pages = read_table(spark, tables, "pages")
    return url_verdicts(pages, pages.select(F.regexp_extract("html", r"(?is)<title[^>]*>([^<]*)", 1).alias("title")))
