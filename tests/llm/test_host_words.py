"""Host names are split by any title word, however rare, and unlisted addresses get a learned verdict."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.llm.url_filter import host_words, url_verdicts


def _words(spark, hosts, titles):
    found = host_words(spark.createDataFrame([(h,) for h in hosts], "host string"), titles)
    return {r.host: r.words for r in found.collect()}


def test_rare_words_split_a_host_beside_many_common_ones(spark):
    # Sixty thousand words that occur twice, made of letters only, and two that occur once.
    letters = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    common = spark.range(100_000, 160_000).select(F.concat_ws(" ", letters, letters).alias("title"))
    titles = common.unionByName(spark.createDataFrame([("Quiet Zebra",), (None,)], "title string"))
    hosts = ["quietzebra.org", "www.quiet-zebra.net", "", "quiet", "xxquiet.com", "z" * 100_000 + ".com", "quietzebra.org"]
    assert _words(spark, hosts, titles) == {
        "quietzebra.org": ["quiet", "zebra"], "www.quiet-zebra.net": ["www", "quiet", "zebra"], "": [], "quiet": ["quiet"],
        "xxquiet.com": ["xx", "quiet"], "z" * 100_000 + ".com": ["z" * 100_000],
    }


def test_learned_verdicts_follow_the_words_of_listed_hosts(spark):
    bad, good = ["casinobonus", "bonuscasino", "casino"], ["gardenbook", "bookgarden", "garden"]
    urls = [f"http://{h}{i}.com/de/x" for i in range(5) for h in bad] + [f"http://{h}{i}.org/x" for i in range(5) for h in good]
    pages = [(i, url) for i, url in enumerate(urls)] + [(100, "http://bonus-casino.net/x"), (101, "http://book-garden.net/x"), (102, None)]
    titles = spark.createDataFrame([("casino bonus garden book",)], "title string")
    df = spark.createDataFrame(pages, "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_verdicts(df, titles).collect()}
    assert len(got) == len(pages) and got[100] == (None, "block") and got[101] == (None, "allow") and got[0] == ("com/de/", "block")


def test_no_pages(spark):
    assert url_verdicts(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "title string")).collect() == []
