"""Spelling variants: words that differ by one letter, found by walking a trie level by level.

The trie is a table. A node stands for the letters read so far; it lists its edges, each with
the letters up to the next node, where words part or end. A walk is a row with a word, how much of it
is read, and a node. It starts where two words can part, takes one edge with
a letter changed or added, and then follows the edges that agree with the rest of the word. Each
level is one join of all walks with the table of nodes. Those that end together with a
word of the trie have found a neighbour.

Two words one letter apart agree in their first or in their last half. So words go into the trie forwards and
backwards, and letters change in the second half only, where a trie has few branches.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastat.llm.storage import saved
from areastat.llm.words import mix, places

_PENDING = 200_000      # distinct words that a task counts before it hands them on


def spelling_forms(documents: DataFrame) -> DataFrame:
    """The words of all ``documents`` with the common spelling that each is a rare variant of."""
    return variant_forms(word_counts(documents, "text"))


def word_counts(texts: DataFrame, text: str, letters: int = 7, occurrences: int = 2) -> DataFrame:
    """``(word, n)`` of all words with at least ``letters`` letters and ``occurrences``, upper-case A-Z lowered.

    Letters are A-Z and those of Latin-1 from U+00C0 on. Null texts have no words; repeated rows count each time.
    """
    counted = texts.select(text).mapInArrow(lambda batches: _counted(batches, letters), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def variant_forms(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``counts`` (distinct words and their ``n``).

    ``n_near`` is the number of other words that one inserted, deleted or replaced letter makes of the word. ``form`` is the most
    frequent of them (of equals the first in code-point order) if it is ``ratio`` times as frequent as the word,
    else null. ``root`` is the last word that forms lead to, the word itself if it has none.
    """
    counts = saved(counts.select("word", "n"), "words")
    pairs = saved(neighbours(counts.select("word")), "neighbours")
    both = pairs.union(pairs.select("other", "word"))
    best = (both.join(counts.select(F.col("word").alias("other"), F.col("n").alias("m")), "other").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("less"), "other")).alias("best")))
    forms = saved(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best")).alias("best")), "forms")
    return (forms.join(_roots(forms.where("best IS NOT NULL").select("word", F.col("best.other").alias("root")), ratio,
                              counts), "word", "left")
            .select("word", F.col("best.other").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
                    (-F.col("best.less")).alias("form_n")))


def _roots(steps: DataFrame, ratio: int, counts: DataFrame) -> DataFrame:
    """The end of each word's chain of forms; every pass doubles the steps taken.

    Counts grow ``ratio`` times with every step, so the largest count limits the length of chains.
    """
    most, reach = counts.agg(F.max("n")).first()[0] or 1, 1
    while ratio ** reach <= most:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = saved(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        reach *= 2
    return steps


def neighbours(words: DataFrame) -> DataFrame:
    """``(word, other)``: each pair of distinct ``words`` that one letter inserted, deleted or replaced tells apart, once."""
    passed, trie = _trie(words)
    walks = _first_steps(passed, trie)
    met = []
    while True:
        walks = saved(walks, "walks")
        if walks.isEmpty():
            break
        met.append(walks.where("read = length(letters)"))
        walks = (walks.where("read < length(letters)").join(trie, "node")
                 .withColumn("edge", F.expr("get(filter(edges, e -> e.label = substring(letters, read + 1, length(e.label))), 0)"))
                 .where("edge IS NOT NULL")
                 .select("letters", "back", (F.col("read") + F.length("edge.label")).alias("read"), "edge.node"))
    word = F.when(F.col("back"), F.reverse("letters")).otherwise(F.col("letters"))
    ends = passed.where("stop IS NULL").select(word.alias("other"), "node")
    return (functools.reduce(DataFrame.union, met, walks).join(ends, "node").select(word.alias("word"), "other")
            .where(F.levenshtein("word", "other", 1) == 1).distinct())


def _trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes that each word passes in its second half, and the edges of each node.

    Every edge says in two times 64 bits which hashes the ends of words beyond it have, so that most walks needn't go there.
    """
    paths = saved(words.where("word IS NOT NULL").select("word").mapInArrow(
        _paths, "word string, back boolean, depth array<int>, node array<long>, next array<int>"), "paths")
    letters = F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word"))
    steps = paths.select(letters.alias("letters"), "back", F.inline(F.arrays_zip("depth", "node", "next"))).withColumn(
        "rest", _rest("depth"))
    nodes = steps.groupBy("node").agg(F.min("next").alias("low"), F.max("next").alias("high"),
                                      F.bit_or(F.expr("shiftleft(1L, rest & 63)")).alias("beyond"),
                                      F.bit_or(F.expr("shiftleft(1L, rest >> 6)")).alias("further"))
    # Words part or end at a node; what lies between two nodes is one edge.
    kept = steps.drop("next", "rest").join(nodes.where("low < 0 OR low < high").drop("low", "high"), "node")
    following = F.lead(F.struct("depth", "node", "beyond", "further")).over(Window.partitionBy("letters", "back").orderBy("depth"))
    passed = saved(kept.select("letters", "back", F.col("depth").alias("read"), "node",
                               following.alias("stop")), "trie-paths")
    edge = F.struct(F.expr("substring(letters, read + 1, stop.depth - read)").alias("label"), "stop.node", "stop.beyond", "stop.further")
    return passed, saved(passed.where("stop IS NOT NULL").groupBy("node").agg(F.collect_set(edge).alias("edges")), "trie")


def _rest(read: str) -> Column:
    """Twelve bits for the letters that follow the first ``read`` ones."""
    return F.expr(f"CAST(xxhash64(substring(letters, {read} + 1, 32)) & 4095 AS int)")


def _first_steps(passed: DataFrame, trie: DataFrame) -> DataFrame:
    """All walks after the edge on which a letter differs: ``letters`` of the word, ``read`` of them, and the ``node``."""
    begun = passed.where("read >= length(letters) DIV 2").drop("stop")
    # The edge's first letter replaces the word's next one (a smaller one, so each pair counts once), or stands before it.
    edges = (begun.join(trie, "node").select("letters", "back", "read", F.explode("edges").alias("edge"))
             .select("letters", "back", "read", "edge.*", F.explode(F.array(F.lit(1), F.lit(0))).alias("replaced"))
             .withColumn("to", F.col("read") + F.length("label") + F.col("replaced") - 1)
             .where("to <= length(letters)").withColumn("rest", _rest("to")))
    return edges.where("""beyond & shiftleft(1L, rest & 63) <> 0 AND further & shiftleft(1L, rest >> 6) <> 0
        AND substring(label, 2) = substring(letters, read + 1 + replaced, length(label) - 1)
        AND CASE replaced WHEN 1 THEN substring(label, 1, 1) > substring(letters, read + 1, 1)
                          ELSE substring(label, 1, 1) <> substring(letters, read + 1, 1) END""").select(
        "letters", "back", F.col("to").alias("read"), "node")


def _counted(batches: Iterator[pa.RecordBatch], letters: int) -> Iterator[pa.RecordBatch]:
    runs = re.compile(f"[a-zÀ-ÿ]{{{letters},}}").findall
    counts: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(runs((text or "").encode().lower().decode()))     # bytes lower A-Z alone
            if len(counts) > _PENDING:
                yield rows()
                counts.clear()
    yield rows()


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's nodes from the end of its first half on, forwards and then backwards.

    A node is a hash of the letters before it, and ``next`` the letter after it (-1 at the word's end).
    """
    for batch in batches:
        words = batch.column(0).to_pylist()
        size = np.fromiter(map(len, words), np.int64, len(words))
        end = np.cumsum(size)
        start = end - size
        code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        place = np.arange(len(code)) - np.repeat(start, size)
        factors = places(int(size.max(initial=1)), 11)
        value = mix(code.astype(np.uint64) + np.uint64(1))
        # Sums over any first letters of a word are differences of these, and those over any last letters, read backwards.
        ahead = np.append(np.uint64(0), np.cumsum(value * factors[place]))
        behind = np.append(np.uint64(0), np.cumsum(value * factors[np.repeat(size, size) - 1 - place]))
        first = np.maximum(size - 1, 0) // 2
        steps = size - first + 1
        offsets = np.append(0, np.cumsum(steps))
        depth = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - first, steps)
        begin, stop = np.repeat(start, steps), np.repeat(end, steps)
        letters = np.append(code.astype(np.int32), np.int32(-1))
        at, back_at = begin + depth, stop - depth
        for back, node, after in ((False, ahead[at] - ahead[begin], letters[at]),
                                  (True, behind[stop] - behind[back_at], letters[back_at - 1])):
            node = mix(node * np.uint64(2) + np.uint64(back)) + depth.astype(np.uint64)
            after = np.where(at == stop, -1, after)
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, kind)) for x, kind in (
                (depth, pa.int32()), (node.view(np.int64), pa.int64()), (after, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.full(len(words), back)), *lists],
                                             ["word", "back", "depth", "node", "next"])
