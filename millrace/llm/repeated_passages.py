"""Passages that repeat, exactly or nearly, in several documents, found by compact windows.

Two texts that share a passage, with a few words changed, share a shorter run of words exactly; how
long a run follows from the least length and similarity. So half as long runs are hashed, and compact
windows pick some of them: for all stretches whose least hash is the same one, that one. At least one
pick lies in every shared run of full length, and it is the same in both texts.

Documents with a pick in common are first compared with the least doc_id that has it, so a passage in many
documents costs one comparison for each. That first document may hold a mere piece of the
passage. Whatever it leaves apart is then compared with all that have the pick, by the words
around it, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.groups import gathered, groups
from millrace.llm.stored import stored
from millrace.llm.words import U64, cuts, mixed, shingles, words
from millrace.sources.tables import read_table

SHINGLE, BLOCK = 5, 256
#: Short stretches around a pick that are compared with each other at once.
AROUND = 1024


def least_common(least: int, percent: int) -> int:
    """How many of ``least`` shingles two passages of that length have in common at least."""
    return -(-2 * percent * least // (100 + percent))


def shared_run(least: int, percent: int) -> int:
    """Length of the run of equal shingles that similar passages hold at least.

    Between two equal runs, a changed, added or missing word costs the two passages nine shingles or
    more. So many changes need many equal shingles, and few changes leave long runs.
    """
    common, apart = least_common(least, percent), 2 * SHINGLE - 1
    return min(-(-max(common * (100 - percent), percent * apart * n) // ((100 - percent) * (n + 1))) for n in range(1, 50)) if percent < 100 else common


def compact_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, left, right) of each window of ``least`` values or more in which ``place`` has the least.

    Values are positive; zeros separate texts, and the first and last value are zeros. Of equal
    values the first in a window counts.
    """
    levels = [values]
    while (step := 1 << (len(levels) - 1)) < len(values):
        wider = np.zeros(len(values), U64)
        wider[:-step] = np.minimum(levels[-1][:-step], levels[-1][step:])
        if not wider.any():
            break
        levels.append(wider)
    # One side of such a window has half of its values at least.
    near = min(len(levels) - 1, max(0, (least // 2).bit_length() - 1))
    right = levels[near] == values
    left = np.zeros(len(values), bool)
    shift = (1 << near) - 1
    left[shift:] = levels[near][: len(values) - shift] == values[shift:]
    place = np.flatnonzero((left | right) & (values > 0))
    own, after, before = values[place], place + 1, place - 1
    for level in range(len(levels) - 1, -1, -1):
        width = 1 << level
        on = levels[level][np.minimum(after, len(values) - 1)] >= own
        after = after + on * width
        begin = before - width + 1
        on = (levels[level][np.maximum(begin, 0)] > own) & (begin >= 0)
        before = before - on * width
    wide = after - before - 1 >= least
    return place[wide], before[wide] + 1, after[wide] - 1


def long_runs(values: np.ndarray, size: int) -> np.ndarray:
    """A positive hash for each ``size`` values in a row, by its first one; zero if there is a zero among them."""
    found = np.zeros(len(values), U64)
    if len(values) >= size:
        total, gaps = np.append(U64(0), np.cumsum(values)), np.append(0, np.cumsum(values == 0))
        found[: len(values) - size + 1] = np.where(gaps[size:] == gaps[:-size], mixed(total[size:] - total[:-size]) | U64(1), U64(0))
    return found


def _values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of texts with zeros between them, and where each text begins."""
    found = words(texts)
    runs = [shingles(found.hashes[x:y], SHINGLE) for x, y in zip(found.first, found.first[1:])]
    begins = np.cumsum([1, *(len(r) + 1 for r in runs)])
    values = np.zeros(begins[-1], U64)
    for at, run in zip(begins, runs):
        values[at : at + len(run)] = run
    return values, begins


def _ends(key: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Which picks to keep where a text repeats itself, as in "ha ha ha": first and last of equal overlapping ones."""
    order = np.argsort(key, kind="stable")
    near = (key[order][1:] == key[order][:-1]) & (np.diff(place[order]) <= size)
    keep = np.ones(len(key), bool)
    keep[order[1:-1]] = ~(near[1:] & near[:-1])
    return keep


def _picks(run: int, keys_only: bool = False):
    """Picked runs of texts by key; with ``keys_only``, just the keys, each once for a text."""
    size = (run + 1) // 2

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in cuts(batch.column("text"), 1 << 18):
                part = batch.slice(a, b - a)
                values, begins = _values(part.column("text"))
                runs = long_runs(values, size)
                place, _, _ = compact_windows(runs, run - size + 1)
                place = place[_ends(runs[place], place, size)]
                key, of = runs[place], np.searchsorted(begins, place, "right") - 1
                if keys_only:
                    order = np.argsort(key, kind="stable")
                    key, of = key[order], of[order]
                    again = np.append(False, (key[1:] == key[:-1]) & (of[1:] == of[:-1]))[: len(key)]
                    yield pa.record_batch({"key": key[~again].view(np.int64)})
                    continue
                docs = part.column("doc_id").to_numpy(zero_copy_only=False)
                yield pa.record_batch({"key": key.view(np.int64), "doc_id": docs[of], "place": (place - begins[of]).astype(np.int32)})

    return find


def _has(own: np.ndarray, other: np.ndarray, kinds: int) -> np.ndarray:
    """Which shingles of ``own`` are in ``other``; both are numbers below ``kinds``."""
    there = np.zeros(kinds, bool)
    there[other] = True
    return there[own]


def _reach(there: np.ndarray, at: int, percent: int) -> tuple[int, int]:
    """The stretch around ``at`` that best keeps to shingles which the other text has too.

    Two sets of equal size are similar by s if each has 2s / (1 + s) of its members in common.
    """
    gain = there - 2 * percent / (100 + percent)
    right = at + int(np.argmax(np.cumsum(gain[at:])))
    return at - int(np.argmax(np.cumsum(gain[at::-1]))), right


def _widest(there: np.ndarray, at: int, percent: int) -> tuple[int, int]:
    """The longest stretch around ``at`` that has enough shingles of the other text and ends on such."""
    if there.all():
        return 0, len(there) - 1
    total = np.append(0, np.cumsum(np.where(there, 100 - percent, -2 * percent)))
    begins, ends = np.flatnonzero(there[: at + 1]), at + np.flatnonzero(there[at:])[::-1]
    # The first end from the right that keeps the sum from each begin at zero or above.
    found = np.searchsorted(np.maximum.accumulate(total[ends + 1]), total[begins])
    width = np.where(found < len(ends), ends[np.minimum(found, len(ends) - 1)] - begins, -1)
    best = int(np.argmax(width))
    return int(begins[best]), int(begins[best] + width[best])


def _alike(own: np.ndarray, first: np.ndarray, kinds: int, place: int, at: int, percent: int) -> tuple[int, int, int, int]:
    """The widest stretches around equal shingles of two texts that each have enough of the other's."""
    a, b, c, d = 0, len(own) - 1, 0, len(first) - 1
    while True:
        before = a, b, c, d
        left, right = _widest(_has(own[a : b + 1], first[c : d + 1], kinds), place - a, percent)
        a, b = a + left, a + right
        left, right = _widest(_has(first[c : d + 1], own[a : b + 1], kinds), at - c, percent)
        c, d = c + left, c + right
        if before == (a, b, c, d):
            return before


def _match(own: np.ndarray, first: np.ndarray, kinds: int, place: int, at: int, least: int, percent: int) -> tuple | None:
    """Bounds of the passage around equal shingles of two texts, and its similarity, if it is long and alike enough."""

    def similarity(a: int, b: int, c: int, d: int) -> float:
        x, y = np.zeros(kinds, bool), np.zeros(kinds, bool)
        x[own[a : b + 1]], y[first[c : d + 1]] = True, True
        share = np.count_nonzero(x & y) / np.count_nonzero(x | y)
        return share if min(b - a, d - c) + 1 >= least and 100 * share >= percent else 0.0

    bounds = _alike(own, first, kinds, place, at, percent)
    if not (share := similarity(*bounds)):
        # Shingles that repeat within a text can mislead the widest stretch.
        a, b = _reach(_has(own, first, kinds), place, percent)
        bounds = a, b, *_reach(_has(first, own[a : b + 1], kinds), at, percent)
        share = similarity(*bounds)
    return (*bounds, share) if share else None


def _likely(there: np.ndarray, places: np.ndarray, least: int, percent: int) -> np.ndarray:
    """Which places lie in ``least`` shingles in a row that have enough of another text's."""
    if len(there) < least:
        return np.zeros(len(places), bool)
    total = np.append(0, np.cumsum(there))
    good = np.append(0, np.cumsum(total[least:] - total[:-least] >= least_common(least, percent)))
    return good[np.minimum(places + 1, len(good) - 1)] > good[np.clip(places - least + 1, 0, len(good) - 1)]


_LINKS = "doc_id long, start_word long, end_word long, first_doc_id long, first_start long, first_end long, similarity double"


def _passages(least: int, percent: int):
    """Passages that documents share with the first one of their block, and keys of picks in none (by doc_id and start_word)."""

    def compare(first: np.ndarray, own: np.ndarray, places: np.ndarray, ats: np.ndarray) -> tuple[list[tuple], np.ndarray]:
        known, numbers = np.unique(np.concatenate([first, own]), return_inverse=True)
        first, own = numbers[: len(first)], numbers[len(first) :]
        found, apart = [], np.ones(len(places), bool)
        todo = _likely(_has(own, first, len(known)), places, least, percent) & _likely(_has(first, own, len(known)), ats, least, percent)
        while todo.any():
            t = int(np.argmax(todo))
            todo[t] = False
            if match := _match(own, first, len(known), int(places[t]), int(ats[t]), least, percent):
                a, b, c, d, share = match
                outside = (places < a) | (places > b)
                todo &= outside
                apart &= outside
                found.append((a, b + SHINGLE, c, d + SHINGLE, share))
        return found, apart

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, "block"):
            nodes, centres, texts = block.column("doc_id").to_pylist(), block.column("first").to_pylist(), block.column("text")
            bounds, ties = block.column("ties").offsets.to_numpy(), block.column("ties").values
            places, ats, keys = (ties.field(c).to_numpy(zero_copy_only=False) for c in ("place", "at", "key"))
            first = shingles(words(texts.slice(centres.index(None), 1)).hashes, SHINGLE)
            rows = []
            for x, y in cuts(texts):
                part = words(texts.slice(x, y - x))
                for i, (begin, end) in enumerate(zip(part.first, part.first[1:]), x):
                    if centres[i] is not None:
                        own = slice(bounds[i], bounds[i + 1])
                        found, apart = compare(first, shingles(part.hashes[begin:end], SHINGLE), places[own], ats[own])
                        rows += [(nodes[i], a, b, centres[i], c, d, s, None) for a, b, c, d, s in found]
                        rows += [(nodes[i], p, *[None] * 5, k) for p, k in zip(places[own][apart].tolist(), keys[own][apart].tolist())]
            if rows:
                yield pa.record_batch(
                    [pa.array(c, pa.float64() if k == 6 else pa.int64()) for k, c in enumerate(zip(*rows))],
                    ["doc_id", "start_word", "end_word", "first_doc_id", "first_start", "first_end", "similarity", "key"],
                )

    return find


def _compared(ties: DataFrame, texts: DataFrame, least: int, percent: int) -> DataFrame:
    """Compares the texts of ``ties`` (first, doc_id, place, at, key), each pair of documents once."""
    ties = ties.groupBy("first", "doc_id").agg(F.sort_array(F.collect_set(F.struct("place", "at", "key"))).alias("ties"))
    ties = stored(ties, "passage-ties")
    parts = ties.groupBy("first").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    others = ties.join(parts, "first").withColumn("block", F.xxhash64("first", F.expr("pmod(hash(doc_id), parts)")))
    centres = others.select("block", F.col("first").alias("doc_id"), F.lit(None).cast("long").alias("first")).distinct()
    centres = centres.withColumn("ties", F.lit(None).cast(ties.schema["ties"].dataType))
    rows = others.select("block", "doc_id", "first", "ties").union(centres)
    return gathered(rows.join(texts, "doc_id"), "block").mapInArrow(_passages(least, percent), f"{_LINKS}, key long")


def _surroundings(reach: int):
    """The shingles up to ``reach`` places before and behind given places of texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in cuts(batch.column("text"), 1 << 20):
                part = batch.slice(a, b - a)
                values, begins = _values(part.column("text"))
                rows = [
                    (doc, place, values[max(begin, begin + place - reach) : min(end - 1, begin + place + reach + 1)].tobytes(), min(place, reach))
                    for doc, places, begin, end in zip(part.column("doc_id").to_pylist(), part.column("places").to_pylist(), begins, begins[1:])
                    for place in places
                ]
                types = (pa.int64(), pa.int32(), pa.binary(), pa.int32())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "place", "around", "middle"])

    return cut


def _wide(there: np.ndarray, at: int, least: int, percent: int) -> np.ndarray:
    """For each row, whether ``_widest`` around ``at`` finds ``least`` values or more."""
    total = np.cumsum(np.where(there, 100 - percent, -2 * percent), axis=1, dtype=np.int32)
    never = np.iinfo(np.int32).max
    ends = np.maximum.accumulate(np.where(there, total, -never)[:, ::-1], axis=1)[:, ::-1]
    begins = np.arange(min(at + 1, there.shape[1] - least + 1))
    before = np.where(there, total - (100 - percent), never)[:, begins]
    return (ends[:, np.maximum(at, begins + least - 1)] >= before).any(axis=1)


def _pairs(least: int, percent: int):
    """Within a block, links every asked row to rows of other labels that have a passage around the pick too.

    Rows that earlier links have joined are not linked again. Stretches lie in a matrix with their picks in
    one column, so that one is compared with many at once; few need the whole comparison after that.
    """
    enough, reach = least_common(least, percent), least + SHINGLE

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, "block"):
            docs, places, asked, middle = (block.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "place", "asked", "middle"))
            root = np.unique(block.column("label").to_numpy(), return_inverse=True)[1]
            around = block.column("around").to_pylist()
            alike = np.unique(np.array([hash(x) for x in around]), return_inverse=True)[1]
            lengths = np.array([len(x) // 8 for x in around])
            bounds = np.append(0, np.cumsum(lengths))
            known, numbers = np.unique(np.frombuffer(b"".join(around), U64), return_inverse=True)
            grid = np.full((len(docs), 2 * reach + 1), len(known))
            grid[np.repeat(np.arange(len(docs)), lengths), np.arange(len(numbers)) + np.repeat(reach - middle - bounds[:-1], lengths)] = numbers
            others = np.flatnonzero(~asked)
            rank = np.full(len(known) + 1, -1)
            found, differ = [], set()
            for q in np.flatnonzero(asked):
                near = others[(docs[others] != docs[q]) & (root[others] != root[q])]
                own = grid[q]
                rank[own] = np.arange(len(own))
                rank[-1] = -1
                hits = rank[grid[near]]
                some = np.count_nonzero(hits >= 0, axis=1) >= enough
                near, hits = near[some], hits[some]
                some = _wide(hits >= 0, reach, least, percent)
                near, hits = near[some], hits[some]
                has = np.zeros((len(near), len(own) + 1), bool)
                has[np.arange(len(near))[:, None], hits] = True
                has[:, -1] = False
                near = near[_wide(has[:, rank[own]], reach, least, percent)]
                rank[own] = -1
                own = numbers[bounds[q] : bounds[q + 1]]
                for i in near:
                    if root[i] != root[q] and (alike[q], alike[i]) not in differ:
                        kinds, both = np.unique(np.concatenate([own, numbers[bounds[i] : bounds[i + 1]]]), return_inverse=True)
                        if _match(both[: len(own)], both[len(own) :], len(kinds), middle[q], middle[i], least, percent):
                            root[root == root[i]] = root[q]
                            a, b = sorted([(docs[q], places[q]), (docs[i], places[i])])
                            found.append((a[0], b[0], b[1], a[1]))
                        else:
                            differ |= {(alike[q], alike[i]), (alike[i], alike[q])}
            if found:
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["first", "doc_id", "place", "at"]
                )

    return link


def _remaining_ties(members: DataFrame, apart: DataFrame, texts: DataFrame, least: int, percent: int) -> DataFrame:
    """Ties among documents with a common pick that a comparison with the first one left ``apart``.

    Picks that overlap in the same documents, at the same distances, belong to one run of words that
    all these have; one of them is taken.
    """
    rows = members.join(apart.select("key").distinct(), "key").join(apart.withColumn("asked", F.lit(True)), ["key", "doc_id", "place"], "left")
    rows = stored(rows.withColumn("asked", F.coalesce("asked", F.lit(False))), "passage-remains")
    first = rows.groupBy("key").agg(F.min(F.struct("doc_id", "place")).alias("f"))
    runs = rows.join(first, "key").groupBy("key", "f").agg(
        F.count("*").alias("n"),
        F.count_if("asked").alias("rest"),
        F.sum(F.xxhash64("doc_id", F.expr("place - f.place"), "asked").cast("decimal(38,0)")).alias("of"),
    )
    step = (shared_run(least, percent) + 1) // 2
    runs = runs.where("n > 2").groupBy("n", "rest", "of", "f.doc_id", F.expr(f"f.place div {step}")).agg(F.min("key").alias("key"))
    rows = rows.join(runs.select("key", "n", "rest"), "key").selectExpr(
        "key", "doc_id", "place", "asked", "if(asked, xxhash64(doc_id, place), 0L) as label",
        f"cast(ceil(n / {AROUND}) as int) as across", f"cast(ceil(rest / {AROUND}) as int) as down",
    )
    columns = ["doc_id", "place", "label"]
    asking = rows.where("asked").selectExpr(
        "key", "true as asked", *columns, "pmod(hash(doc_id), down) as i", "explode(sequence(0, across - 1)) as j"
    )
    others = rows.selectExpr("key", "false as asked", *columns, "explode(sequence(0, down - 1)) as i", "pmod(hash(doc_id), across) as j")
    blocks = asking.union(others).select(F.xxhash64("key", "i", "j").alias("block"), "asked", *columns)
    places = rows.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    around = texts.join(places, "doc_id").mapInArrow(
        _surroundings(least + SHINGLE), "doc_id long, place int, around binary, middle int"
    )
    pairs = gathered(blocks.join(around, ["doc_id", "place"]), "block").mapInArrow(
        _pairs(least, percent), "first long, doc_id long, place int, at int"
    )
    return pairs.withColumn("key", F.lit(0).cast("long"))


def _direct(links: DataFrame) -> DataFrame:
    """Distinct links without those that follow from two others: both passages are linked to one in an earlier document."""
    own, other = links.alias("own"), links.alias("other")
    implied = (
        own.join(other, F.expr("""own.doc_id = other.doc_id and other.first_doc_id < own.first_doc_id
            and other.start_word <= own.start_word and other.end_word >= own.end_word"""))
        .select("own.*", F.col("other.first_doc_id").alias("earlier"))
        .alias("own")
        .join(other, F.expr("""own.first_doc_id = other.doc_id and own.earlier = other.first_doc_id
            and other.start_word <= own.first_start and other.end_word >= own.first_end"""), "left_semi")
    )
    return links.subtract(implied.drop("earlier"))


def repeated_passages(docs: DataFrame, least_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages of documents (doc_id, text) that an earlier document has too.

    A row has the passage's words (start, end exclusive) in the document and in ``first_doc_id``, a
    lesser doc_id, and the similarity of their five-word shingles, ``percent`` at least. Documents that
    share a passage are linked by such a row, or by rows that lead from one to the other through
    documents with that passage: a passage in n documents gives about n rows, not all pairs.
    Documents without such a passage have no row, nor have null, empty and shorter texts and rows
    without doc_id. Of rows with the same doc_id one is read. Repeats within a document don't count.
    """
    least = least_words - SHINGLE + 1
    run = shared_run(least, percent)
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keys = texts.mapInArrow(_picks(run, keys_only=True), "key long")
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    members = stored(texts.mapInArrow(_picks(run), "key long, doc_id long, place int").join(shared, "key"), "passage-picks")
    firsts = members.groupBy("key").agg(F.min(F.struct("doc_id", "place")).alias("f"))
    ties = members.join(firsts, "key").where("doc_id != f.doc_id")
    ties = ties.select(F.col("f.doc_id").alias("first"), "doc_id", "place", F.col("f.place").alias("at"), "key")
    texts = stored(texts.join(members.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]), "passage-texts")
    found = stored(_compared(ties, texts, least, percent), "passages")
    apart = found.where("key is not null").select("key", "doc_id", F.col("start_word").cast("int").alias("place"))
    more = _compared(_remaining_ties(members, apart, texts, least, percent), texts, least, percent)
    return _direct(stored(found.union(more).where("key is null").drop("key"), "passage-links"))


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated passages of fifty words or more in all ``documents``."""
    return repeated_passages(read_table(spark, tables, "documents"))
