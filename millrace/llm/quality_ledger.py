"""Quality rules kept as a ledger of failure bits, so that policies are applied without rereading texts.

Every rule is evaluated once per document. The ledger keeps what was measured and one bit per failed
rule. A policy is a named set of rules: it keeps a document that fails none of them, which is one
bitwise operation. What a rule costs a policy is a count over the same bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.llm.columns import bound, repeated_windows, word_array
from millrace.sources.tables import read_table

#: Rules by bit, each with the condition under which a document fails it.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "n_lines > 3 and 100 * n_dup_lines > 30 * n_lines",
    "symbols": "10 * n_symbols > 3 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
}
#: Published policies; a later version never changes an earlier one.
POLICIES = {
    "v1": ("few_words", "repeated_words"),
    "v2": ("few_words", "repeated_words", "repeated_lines", "symbols", "short_words", "long_words"),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _measured(text: Column) -> Column:
    blank = r"[\x20\x09-\x0D]+"
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    return bound(
        word_array(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, blank, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            bound(
                lines,
                lambda x: F.struct(
                    F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
                ),
            ).alias("lines"),
            repeated_windows(words, 5).alias("n_repeat_words"),
        ),
    )


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text) its measurements and ``failures``, a bit for each failed rule.

    ``n_repeat_words`` counts words that lie in a window of five words found twice or more in the
    text; ``n_dup_lines`` lines with a word that equal an earlier line. A null text is like an empty
    one: no words, and ``few_words`` fails. Repeated rows give repeated results.
    """
    found = docs.select("doc_id", _measured(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("m"))
    found = found.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.lines.n_lines", "m.lines.n_dup_lines", "m.n_repeat_words"
    )
    bits = (F.when(F.expr(failed), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, failed in enumerate(RULES.values()))
    return found.withColumn("failures", reduce(Column.bitwiseOR, bits))


def keeps(policy: str) -> Column:
    """Whether a policy keeps a ledger row."""
    return F.col("failures").bitwiseAND(mask(policy)) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy, how many documents it rejects, and rejects alone.

    The latter would be kept without the rule. An empty ledger gives zeros.
    """
    failed = F.col("failures").bitwiseAND(mask(policy))
    counts = []
    for rule in POLICIES[policy]:
        bit = 1 << list(RULES).index(rule)
        counts += [F.count_if(failed.bitwiseAND(bit) != 0).alias(rule), F.count_if(failed == bit).alias(f"{rule}_alone")]
    rows = ", ".join(f"'{rule}', `{rule}`, `{rule}_alone`" for rule in POLICIES[policy])
    return ledger.agg(*counts).selectExpr(f"stack({len(POLICIES[policy])}, {rows}) as (rule, rejected, rejected_alone)")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Ledger of all ``documents`` with the verdicts of the first and the current policy."""
    ledger = quality_ledger(read_table(spark, tables, "documents"))
    measured = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select(*measured, (~keeps("v1")).alias("base_failed"), keeps("v2").alias("kept"), "n_lines", "failures")
