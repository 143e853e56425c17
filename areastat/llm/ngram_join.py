"""Near-duplicate documents: a Jaccard join on word n-grams with PartEnum signatures.

Two texts link when the Jaccard similarity of their sets of word n-grams reaches a
limit. Similar sets differ in a limited number ``k`` of n-grams. The hash domain of
the n-grams is cut into more than ``k`` partitions, so similar sets agree on whole
partitions, and each partition's content is a signature. Sizes fall into bands of
ratio 1 / similarity, and a set signs for its own band and the next, so each similar
pair meets in one band:

* Similar sets agree on at least half of their partitions. Large sets have more than it takes,
  so those signatures do that fall into a fixed share of all hashes. Even a pair just at the limit has ``SHARED`` of
  them in common on average; that none is left has a chance below one in a million.
* Each set may leave out its most frequent signatures (those of a passage that many texts quote).
* Each set is first compared with the smallest one of its group, which joins families of copies. Then
  sets that are still apart are compared: all pairs in groups of up to ``SMALL`` sets, and in
  larger ones those that share one of their rarest n-grams, as similar sets must.

Bit sketches, whose distance never exceeds that of the sets, discard most pairs. A short one travels
with each signature, so most pairs of unlike sets are never formed; a longer one is looked up for the
others. The rest are compared exactly. Equal texts count once throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastat.llm.components import components
from areastat.llm.storage import saved
from areastat.llm.words import Words, distinct, mix, word_slices
from areastat.sources.tables import read_table

SMALL = 32
PARTITIONS_PER_DIFFERENCE = 2
SHARED = 32             # signatures that similar sets have in common, on average
SPARE = 4               # of these, how many a set may leave out
BRIEF = 4               # 64-bit numbers in a short sketch


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group: five-word shingles, similarity of 0.8 or more."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), "doc_id", "text")


def one_per_group(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest doc_id.

    Rows that repeat a doc_id count as one document, of which one row stays. Rows
    without a doc_id stay.
    """
    groups = near_duplicate_groups(documents.select("doc_id", "text"), "doc_id", "text")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    rest = [c for c in documents.columns if c != "doc_id"]
    named = (documents.join(first, F.col("doc_id") == F.col("_first")).groupBy("doc_id")
             .agg(F.min(F.struct(*rest)).alias("_row")))
    return (named.select(*[F.col(c) if c == "doc_id" else F.col("_row")[c].alias(c) for c in documents.columns])
            .unionByName(documents.where("doc_id IS NULL")))


def near_duplicate_groups(documents: DataFrame, key: str, text: str, words: int = 5,
                          percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id)`` per row of ``documents``.

    ``n_shingles`` is the number of distinct n-grams of ``words`` words; a shorter
    text counts as one. ``component_id`` is the smallest key reachable over links.
    Texts without a word (null, empty, white space) have no n-gram and link with
    nothing. Rows that repeat a key are one node. Rows without a key get null.
    ``key`` is an integer column; other columns are ignored.
    """
    documents = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    signed = saved(documents.mapInArrow(
        lambda batches: _signatures(batches, words, percent),
        "key long, n_shingles long, set long, sketch binary, brief array<long>, "
        "low_spare int, low array<long>, high_spare int, high array<long>"), "shingles")
    sets = signed.where("set IS NOT NULL AND key IS NOT NULL").groupBy("set").agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"),
        F.first("brief", ignorenulls=True).alias("brief"))
    members = _members(signed, sets.select("set", "brief"), percent)
    pairs = saved(_sketched(_stars(members), sets, percent), "pairs")
    shared = members.select("set").distinct()
    content = saved(documents.join(shared.join(sets, "set").select("key").distinct(), "key").mapInArrow(
        lambda batches: _contents(batches, words), "set long, shingles array<long>")
        .dropDuplicates(["set"]), "contents")

    links = saved(_similar(pairs, content, percent), "links")
    groups = saved(components(links), "groups").withColumnRenamed("node", "set")
    hot = members.where(F.col("size") > SMALL).select("set", "brief").distinct()
    apart = _group_pairs(members, groups, percent).union(_rare_pairs(content, hot, groups, percent))
    links = groups.union(_similar(saved(_sketched(apart.distinct(), sets, percent), "apart"), content, percent))
    joined = components(links).withColumnRenamed("node", "set").join(sets.select("set", "key"), "set")
    least = joined.groupBy("root").agg(F.min("key").alias("least"))
    roots = (sets.select("set", "key").join(joined.join(least, "root").select("set", "least"), "set", "left")
             .select("set", F.coalesce("least", "key").alias("component")))
    return _by_key(signed, roots).withColumnRenamed("key", key)


def _by_key(signed: DataFrame, roots: DataFrame) -> DataFrame:
    """Each row's component; keys with several texts join those texts' components."""
    rows = signed.select("key", "n_shingles", "set")
    return (rows.where("set IS NOT NULL").join(roots, "set", "left")
            .select("key", "n_shingles", F.when(F.col("key").isNotNull(), F.col("component")).alias("component_id"))
            .union(rows.where("set IS NULL").select("key", "n_shingles", F.col("key").alias("component_id"))))


# Per text, in Python workers

def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """The text's number and its sorted distinct n-gram hashes, for texts with a word."""
    for part in word_slices(column):
        at, grams = part.ngrams(words)
        ends = np.searchsorted(part.text[at], np.arange(part.first, part.first + part.texts + 1))
        bounds = part.word_bounds()
        for i in range(part.texts):
            if ends[i + 1] > ends[i]:
                yield part.first + i, distinct(grams[ends[i]:ends[i + 1]])
            elif bounds[i + 1] > bounds[i]:
                yield part.first + i, _whole(part, bounds[i], bounds[i + 1])


def _whole(part: Words, start: int, end: int) -> np.ndarray:
    places = np.arange(1, end - start + 1, dtype=np.uint64) * np.uint64(2)
    return mix((part.hash[start:end] * (places + np.uint64(1))).sum(keepdims=True) + np.uint64(end - start))


def _set_key(grams: np.ndarray) -> int:
    return int(mix(mix(grams ^ np.uint64(0x5bd1e995)).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def _signatures(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        rows: list[tuple | None] = [None] * batch.num_rows
        for i, grams in _sets(batch.column(1), words):
            key = _set_key(grams)
            if key in seen:     # its signatures are there
                rows[i] = (len(grams), key, None, None, None, None, None, None)
            else:
                seen.add(key)
                rows[i] = (len(grams), key, _sketch(grams), _brief(grams), *_signed(grams, percent))
        blank = (0, None, None, None, None, None, None, None)
        columns = list(zip(*(r or blank for r in rows))) or [()] * 8
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int64()),
                 pa.int32(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))],
            ["key", "n_shingles", "set", "sketch", "brief", "low_spare", "low", "high_spare", "high"])


def _contents(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(_set_key(g), g.view(np.int64)) for _, g in _sets(batch.column(1), words)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in found], pa.int64()), pa.array([g for _, g in found], pa.list_(pa.int64()))],
            ["set", "shingles"])


def _signed(grams: np.ndarray, percent: int) -> Iterator:
    """For the set's own size band and the next: signatures it may leave out, and all signatures.

    A set with too few filled partitions to be sure of sharing one also signs for its empty
    ones; two such sets agree on one or the other.
    """
    ratio = 100 / percent
    n = len(grams)
    band = int(math.log(n, ratio) + 1e-12)
    share = (100 - percent) / (100 + percent)    # most of both sizes together in which similar sets differ
    contents = mix(grams)
    for b in (band, band + 1):
        top = ratio ** (b + 1)
        most = int(2 * top * share) + 1
        count = most * PARTITIONS_PER_DIFFERENCE + 2
        chance = SHARED / (count - most)
        differences = int((n + min(top, n * ratio)) * share + 1e-9)
        part = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        start = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        filled, signs = part[start], np.add.reduceat(contents, start)
        spare = len(start) - differences - 1
        if spare < 0:
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), filled)
            filled, signs = np.r_[filled, empty], np.r_[signs, np.zeros(len(empty), np.uint64)]
        signs = mix(signs + mix(filled + np.uint64(b << 32)))
        if chance < 1:
            spare, signs = SPARE, signs[signs < np.uint64(chance * 2 ** 64)]
        yield max(spare, 0)
        yield signs.view(np.int64)


def _sketch(grams: np.ndarray) -> bytes:
    """One bit for each of about as many classes as the set has members: the parity of its members there."""
    return _parities(grams, 1 << max(6, (len(grams) - 1).bit_length())).tobytes()


def _brief(grams: np.ndarray) -> np.ndarray:
    return _parities(grams, 64 * BRIEF).view(np.int64)


def _parities(grams: np.ndarray, bits: int) -> np.ndarray:
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1)


def _sketch_distance(a: bytes, b: bytes) -> int:
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if len(x) < len(y):
        x, y = y, x
    if len(x) > len(y):     # fold: parities of joined classes
        x = np.bitwise_xor.reduce(x.reshape(-1, len(y)))
    return int(np.bitwise_count(x ^ y).sum())


# Candidate pairs

def _near(x: str, y: str, sizes: str, percent: int) -> str:
    """Whether two short sketches allow the similarity of sets that have ``sizes`` members together."""
    far = " + ".join(f"bit_count({x}[{i}] ^ {y}[{i}])" for i in range(BRIEF))
    return f"{100 + percent} * ({far}) <= {100 - percent} * ({sizes})"


def _members(signed: DataFrame, briefs: DataFrame, percent: int) -> DataFrame:
    """``(sign, set, n, brief, size, least)``: sets in groups of two or more that share a signature.

    ``least`` is the smallest set of the group, or null where the short sketches tell that it is not similar.
    """
    rows = signed.where("sketch IS NOT NULL")
    low, high = (rows.select(F.explode(c).alias("sign"), "set", F.col("n_shingles").cast("int").alias("n"),
                             F.col(f"{c}_spare").alias("spare"), F.lit(c == "high").alias("high"))
                 for c in ("low", "high"))
    shared = (low.union(high).withColumn("size", F.count("*").over(Window.partitionBy("sign")))
              .where("size > 1").distinct())
    frequent = Window.partitionBy("set", "high").orderBy(F.desc("size"), "sign")
    group = Window.partitionBy("sign")
    kept = (shared.join(briefs, "set").withColumn("rank", F.row_number().over(frequent)).where("rank > spare")
            .select("sign", "set", "n", "brief")
            .withColumn("size", F.count("*").over(group))
            .withColumn("_least", F.min(F.struct("set", "n", "brief")).over(group)).where("size > 1"))
    near = F.expr(_near("brief", "_least.brief", "n + _least.n", percent))
    return saved(kept.select("sign", "set", "n", "brief", "size", F.when(near, F.col("_least.set")).alias("least")), "signatures")


def _stars(members: DataFrame) -> DataFrame:
    """Each set with the smallest one of its groups."""
    return members.where("set <> least").select(F.col("least").alias("a"), F.col("set").alias("b")).distinct()


def _group_pairs(members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a signature of a small group and are still apart."""
    small = (members.where(F.col("size") <= SMALL).join(groups, "set", "left")
             .select("sign", F.col("set").alias("a"), "n", F.col("brief").alias("x"), F.coalesce("root", "set").alias("r")))
    other = small.select("sign", F.col("a").alias("b"), F.col("n").alias("m"), F.col("x").alias("y"), F.col("r").alias("root"))
    return small.join(other, "sign").where(
        f"a < b AND r <> root AND {percent} * greatest(n, m) <= 100 * least(n, m) AND {_near('x', 'y', 'n + m', percent)}"
    ).select("a", "b")


def _rare_pairs(content: DataFrame, hot: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``hot`` sets in different groups that share one of their rarest n-grams.

    Similar sets of sizes a <= b share at least 2p / (1 + p) * a of their members, and p * b,
    so their rarest common member stands among the first few of either, rarest first, and enough
    members follow it in both.
    """
    grams = content.join(hot.select("set"), "set").select("set", F.size("shingles").alias("n"), F.explode("shingles").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("size")).where("size > 1")
    rare = Window.partitionBy("set").orderBy("size", "gram")
    # N-grams of one set alone come first in its order; they join nothing.
    ranked = (grams.join(counts, "gram")
              .withColumn("alone", F.col("n") - F.count("*").over(Window.partitionBy("set")))
              .withColumn("rank", F.row_number().over(rare) + F.col("alone"))
              .where(f"rank <= n - ceil(n * {percent} / 100) + 1")
              .join(groups, "set", "left").join(hot, "set")
              .select("gram", "set", "n", "rank", "brief", F.coalesce("root", "set").alias("root")))
    ranked = saved(ranked, "rare")
    a = ranked.where(f"rank <= n - ceil(n * {2 * percent} / {100 + percent}) + 1").select(
        "gram", F.col("set").alias("a"), "n", F.col("brief").alias("x"), F.col("root").alias("r"), F.col("rank").alias("i"))
    b = ranked.select("gram", F.col("set").alias("b"), F.col("n").alias("m"), F.col("brief").alias("y"), "root",
                      F.col("rank").alias("j"))
    return (a.join(b, "gram").where(
        f"r <> root AND n <= m AND {percent} * m <= 100 * n "
        f"AND {100 + percent} * (least(n - i, m - j) + 1) >= {percent} * (n + m) "
        f"AND {_near('x', 'y', 'n + m', percent)}")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _sketched(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches allow the similarity."""
    a = sets.select(F.col("set").alias("a"), "n", "sketch")
    b = sets.select(F.col("set").alias("b"), F.col("n").alias("m"), F.col("sketch").alias("other"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n, m, x, y = batch.columns
            far = np.fromiter(map(_sketch_distance, x.to_pylist(), y.to_pylist()), np.int64, len(batch))
            sizes = n.to_numpy() + m.to_numpy()
            near = pa.array((100 + percent) * far <= (100 - percent) * sizes)
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(near)

    return pairs.join(a, "a").join(b, "b").select("a", "b", "n", "m", "sketch", "other").mapInArrow(
        keep, "a long, b long")


def _similar(pairs: DataFrame, content: DataFrame, percent: int) -> DataFrame:
    a = content.select(F.col("set").alias("a"), F.col("shingles").alias("x"))
    b = content.select(F.col("set").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(a, "a").join(b, "b")
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"))
