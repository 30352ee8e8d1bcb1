"""Text probabilities from a hierarchical Pitman-Yor model of words.

Each word is a restaurant whose customers are the words that follow it. A table serves one word and
sends one customer to the parent restaurant, which all words share and whose own tables draw from a
uniform choice of known words. Seatings are resampled in sweeps: given the totals of the last sweep,
the tables of different word pairs don't depend on each other, so pairs are seated in parallel. A pair
that occurs once has one table, so only pairs that recur take part; the others follow from word counts.

Texts never meet the whole model. Documents form chunks. Word pairs are counted in parts, by hash,
and each part answers every chunk with the counts of the chunk's own pairs, in the order of their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.stored import stored
from millrace.llm.words import U64, cuts, distinct, mixed, words
from millrace.sources.tables import read_table

#: Sweeps that draw seatings; one more takes the mean over seatings.
SWEEPS = 4
#: Discount and strength of the words' restaurants and of their parent.
DISCOUNT, STRENGTH, PARENT_DISCOUNT, PARENT_STRENGTH = 0.8, 1.0, 0.6, 10.0
#: Neighbouring document numbers that share a chunk, and bytes of text for each part of the word pairs.
CHUNK, PART_BYTES = 4_000, 12 << 20
_END = U64(0x5851F42D4C957F2D)
_RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
#: What a chunk needs to know of a word: its count, then what it had before and after the last sweep.
_RATES = ["old_reach", "old_chance", "reach", "chance"]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, word before, text) for all words of consecutive texts and an end for each.

    An end comes before the first word of a text.
    """
    found = words(texts)
    n = np.diff(found.first) + 1
    ends = np.cumsum(n) - 1
    token = np.full(int(n.sum()), _END, U64)
    inside = np.ones(len(token), bool)
    inside[ends] = False
    token[inside] = found.hashes
    return token, np.append(_END, token[:-1]), np.repeat(np.arange(len(texts)), n)


def _pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(before ^ _END) + word


def _firsts(x: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, x[1:] != x[:-1])) if len(x) else np.empty(0, np.int64)


def _learned_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(chunk, word, word before, whether to learn from it) for the tokens of each chunk part."""
    for batch in batches:
        for a, b in cuts(batch.column("text"), 16 << 20):
            part = batch.slice(a, b - a)
            chunks, learned = (part.column(c).to_numpy(zero_copy_only=False) for c in ("chunk", "learned"))
            token, before, text = _tokens(part.column("text"))
            for chunk in np.unique(chunks):
                own = np.flatnonzero(chunks[text] == chunk)
                yield chunk, token[own], before[own], learned[text[own]]


def _chunk_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each chunk part with their training counts."""
    for chunk, token, _, learned in _learned_by_chunk(batches):
        order = np.argsort(token)
        first = _firsts(token[order])
        yield pa.record_batch(
            {
                "chunk": np.full(len(first), chunk),
                "word": token[order[first]].view(np.int64),
                "n": np.add.reduceat(learned[order].astype(np.int64), first),
            }
        )


def _chunk_pairs(parts: int):
    """Distinct word pairs of each chunk part with their training counts, dealt to ``parts`` by hash."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, token, before, learned in _learned_by_chunk(batches):
            pair = _pairs(before, token)
            order = np.argsort(pair)
            pair = pair[order]
            first = _firsts(pair)
            part = (pair[first] >> U64(32)) * U64(parts) >> U64(32)
            bounds = pa.array(np.searchsorted(part, np.arange(parts + 1, dtype=U64)), pa.int32())
            columns = {
                "before": before[order[first]].view(np.int64),
                "word": token[order[first]].view(np.int64),
                "n": np.add.reduceat(learned[order], first, dtype=np.int32),
            }
            lists = {c: pa.ListArray.from_arrays(bounds, pa.array(x)) for c, x in columns.items()}
            yield pa.record_batch({"chunk": np.full(parts, chunk), "part": np.arange(parts)} | lists)

    return pairs


def _counted_pairs(rows: pa.Table) -> pa.Table:
    """Training counts of one part's pairs: a row for each chunk, and one with all pairs that recur."""
    lists = {c: rows[c].combine_chunks() for c in ("before", "word", "n")}
    before, word, n = (x.flatten().to_numpy() for x in lists.values())
    chunk = np.repeat(rows["chunk"].to_numpy(), pc.list_value_length(lists["n"]).to_numpy())
    pair = _pairs(before.view(U64), word.view(U64))
    order = np.argsort(pair)
    pair = pair[order]
    first = _firsts(pair)
    total = np.add.reduceat(n[order], first, dtype=np.int64) if len(first) else first
    recur = order[first[total > 1]]
    number = np.repeat(np.arange(len(first)), np.diff(first, append=len(pair)))
    # A chunk's pairs in the order of their hashes, each once.
    chunk = chunk[order]
    by_chunk = np.argsort(chunk, kind="stable")
    chunk, number = chunk[by_chunk], number[by_chunk]
    once = np.append(True, (chunk[1:] != chunk[:-1]) | (number[1:] != number[:-1]))[: len(chunk)]
    chunk, number = chunk[once], number[once]
    starts = _firsts(chunk)
    empty = [None] * len(starts)
    return pa.table(
        {
            "chunk": pa.array([*chunk[starts].tolist(), None], pa.int64()),
            "part": pa.array(np.full(len(starts) + 1, rows["part"][0].as_py())),
            "counts": pa.ListArray.from_arrays(
                pa.array([*starts, len(chunk), len(chunk) + len(recur)], pa.int32()), pa.array(np.append(total[number], total[total > 1]))
            ),
            "before": pa.array([*empty, before[recur]], pa.list_(pa.int64())),
            "word": pa.array([*empty, word[recur]], pa.list_(pa.int64())),
        }
    )


def seated(counts: np.ndarray, pull: np.ndarray, discount: float, chance: np.ndarray | None = None) -> np.ndarray:
    """Tables that ``counts`` customers of one word take in a restaurant, for each row.

    A customer opens a table with weight ``pull`` and joins one with the number seated less the
    discounts. Beyond sixteen customers, the next sixteenth of them are seated at once, with randomised
    rounding of the expected number of new tables. ``chance`` gives 64 random bits per row; without it,
    the expected numbers are added up.
    """
    tables = (counts > 0).astype(np.float64)
    on, seats = np.flatnonzero(counts > 1), 1
    while len(on):
        step = max(1, seats >> 4)
        more = np.minimum(step, counts[on] - seats)
        new = more * pull[on] / (pull[on] + seats - discount * tables[on])
        tables[on] += new if chance is None else np.floor(new + (mixed(chance[on] + U64(seats)) >> U64(11)) / 2.0**53)
        seats += step
        on = on[counts[on] > seats]
    return tables


def _spared_tables(sweep: int | None):
    """Customers of each pair that sit at another's table, as followers of a word and as the word itself."""

    def spared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, word, n, reach, chance = (batch.column(c).to_numpy() for c in ("before", "word", "n", "reach", "chance"))
            draw = None if sweep is None else mixed(_pairs(before.view(U64), word.view(U64)) ^ U64(sweep + 1))
            less = n - seated(n, reach.astype(float) * chance, DISCOUNT, draw)
            first = _firsts(word)
            above = np.add.reduceat(less, first) if len(first) else less
            yield pa.record_batch(
                {
                    "word": np.append(before, word[first]),
                    "after": np.append(less, np.zeros(len(first))),
                    "above": np.append(np.zeros(len(less)), above),
                }
            )

    return spared


def _parent_tables(fresh: float, sweep: int | None):
    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, customers = batch.column("word").to_numpy().view(U64), batch.column("customers").to_numpy()
            draw = None if sweep is None else mixed(word ^ U64(sweep + 1))
            tables = seated(customers, np.full(len(word), fresh), PARENT_DISCOUNT, draw)
            yield pa.record_batch([*batch.columns, pa.array(tables)], [*batch.schema.names, "parent_tables"])

    return seat


def _rated(counts: DataFrame, spared: DataFrame, known: int, fresh: float, sweep: int | None) -> tuple[DataFrame, float, float]:
    """Rates of all words after a sweep, the next weight of a new parent table and an unknown word's chance.

    ``reach`` is the weight with which a customer of the word's restaurant opens a table, ``chance``
    the word's probability in the parent restaurant.
    """
    less = spared.groupBy("word").agg(F.sum("after").alias("after"), F.sum("above").alias("above"))
    tables, customers = (F.col("n") - F.coalesce(c, F.lit(0.0)) for c in ("after", "above"))
    seats = counts.join(less, "word", "left").select("word", "n", tables.alias("tables"), customers.alias("customers"))
    seats = seats.mapInArrow(_parent_tables(fresh, sweep), "word long, n long, tables double, customers double, parent_tables double")
    seats = stored(seats, "word-tables", release=True)
    customers, tables = seats.agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in ("customers", "parent_tables"))).first()
    fresh = (PARENT_STRENGTH + PARENT_DISCOUNT * tables) / (known + 1)
    reach = STRENGTH + DISCOUNT * F.col("tables")
    chance = (F.col("customers") - PARENT_DISCOUNT * F.col("parent_tables") + fresh) / (customers + PARENT_STRENGTH)
    return seats.select("word", "n", reach.cast("float").alias("reach"), chance.cast("float").alias("chance")), fresh, fresh / (customers + PARENT_STRENGTH)


def _fitted(counts: DataFrame, pairs: DataFrame, known: int) -> tuple[DataFrame, float]:
    """Words with their count and the rates before and after the last sweep, and an unknown word's chance."""
    first = "inline(array(struct(before as word, n - 1D as after, 0D as above), struct(word, 0D as after, n - 1D as above)))"
    rated, fresh, _ = _rated(counts, pairs.selectExpr(first), known, PARENT_STRENGTH / (known + 1), None)
    for sweep in [*range(SWEEPS), None]:
        old = rated
        pulled = pairs.join(old.select(F.col("word").alias("before"), "reach"), "before").join(old.select("word", "chance"), "word")
        spared = pulled.mapInArrow(_spared_tables(sweep), "word long, after double, above double")
        rated, fresh, unseen = _rated(counts, spared, known, fresh, sweep)
    old = old.select("word", F.col("reach").alias("old_reach"), F.col("chance").alias("old_chance"))
    return rated.join(old, "word").select("word", "n", *_RATES), unseen


def _scores(tokens: int, known: int, unseen: float):
    def score(docs: pa.Table, model: pa.Table) -> pa.Table:
        rows = model.filter(pc.is_valid(model["word"])).sort_by("word")
        word = rows["word"].to_numpy()
        n = np.append(rows["n"].to_numpy(), 0)
        old_reach, old_chance, reach, chance = (np.append(rows[c].to_numpy().astype(float), x) for c, x in zip(_RATES, [STRENGTH, unseen] * 2))
        lists = model.filter(pc.is_valid(model["part"])).sort_by("part")["counts"].combine_chunks()
        counts = lists.flatten().to_numpy()

        def place(token: np.ndarray) -> np.ndarray:
            """Rows of the words; unknown ones have the last."""
            at = np.searchsorted(word, token.view(np.int64))
            return np.where(np.append(word, 0)[at] == token.view(np.int64), at, len(word)) if len(word) else at

        texts = docs["text"].combine_chunks()
        parts = [(a, b, *_tokens(texts.slice(a, b - a))) for a, b in cuts(texts, 16 << 20)]
        all_pairs = distinct(np.concatenate([distinct(_pairs(before, token)) for _, _, token, before, _ in parts])) if parts else None
        sums = []
        for a, b, token, before, text in parts:
            at = place(token)
            after = np.append(place(before[:1]), at[:-1])
            pair, first, back = np.unique(_pairs(before, token), return_index=True, return_inverse=True)
            count, u, w = counts[np.searchsorted(all_pairs, pair)], after[first], at[first]
            tables = seated(count, old_reach[u] * old_chance[w], DISCOUNT)
            p = np.log10((count - DISCOUNT * tables + reach[u] * chance[w]) / (n[u] + STRENGTH))
            base = np.log10((n + 1) / (tokens + known + 1))
            sums.append([np.bincount(text, x, minlength=b - a) for x in (np.ones(len(token)), n[at] > 0, base[at], p[back])])
        n_tokens, n_known, base, score = np.concatenate(sums, axis=1) if sums else np.empty((4, 0))
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "held_out": pc.invert(docs["learned"]),
                "n_tokens": n_tokens.astype(np.int64),
                "n_known": n_known.astype(np.int64),
                "train_tokens": np.full(len(n_tokens), tokens),
                "base_score": base,
                "score": score,
            }
        )

    return score


def text_scores(docs: DataFrame, learned: str) -> DataFrame:
    """Per document (doc_id, text) the log10 probability of its words and end under the model.

    ``learned`` is a condition on the documents that the model may learn from. ``base_score`` is the
    add-one unigram score over the same documents, ``n_known`` counts tokens that they have. A null or
    empty text is an end alone. Without any training text all words are unknown and equally likely.
    Repeated rows count, and are scored, as often as they come.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.expr(f"cast(doc_id as long) div {CHUNK}"), F.lit(-1)).alias("chunk"),
        F.coalesce(F.expr(learned), F.lit(True)).alias("learned"),
    )
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = docs.select("text", "chunk", "learned")
    lists = "before array<long>, word array<long>"
    dealt = rows.mapInArrow(_chunk_pairs(1 + size // PART_BYTES), f"chunk long, part long, {lists}, n array<int>")
    counted = dealt.groupBy("part").applyInArrow(_counted_pairs, f"chunk long, part long, counts array<long>, {lists}")
    counted = stored(counted, "word-pairs", release=True)
    pairs = counted.where("chunk is null").selectExpr("inline(arrays_zip(before, word, counts))").withColumnRenamed("counts", "n")
    found = rows.mapInArrow(_chunk_words, "chunk long, word long, n long")
    counts = stored(found.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"), "word-counts", release=True)
    known, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    model, unseen = _fitted(counts, pairs, known)
    needed = found.select("chunk", "word").join(model, "word").dropDuplicates(["chunk", "word"])
    # Words get an empty list: Arrow takes quadratic time to write many null lists in a row.
    needed = needed.withColumn("counts", F.expr("cast(array() as array<long>)"))
    needed = needed.unionByName(counted.where("chunk is not null").select("chunk", "part", "counts"), allowMissingColumns=True)
    return docs.groupBy("chunk").cogroup(needed.groupBy("chunk")).applyInArrow(_scores(tokens, known, unseen), _RESULT)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all ``documents``; a seventh of them is held out."""
    return text_scores(read_table(spark, tables, "documents"), "crc32(cast(doc_id as string)) % 7 != 2")
