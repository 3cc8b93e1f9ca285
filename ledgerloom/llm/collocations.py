"""Finds phrases whose words occur together far more often than apart.

Phrases are mined shard by shard. The input's partitions form a few shards, and a phrase with
enough occurrences over all has at least its proportional part of them in some shard. So each shard
is mined completely at that lower support, one length after another: a phrase is only looked at
if both its parts that are a word shorter are frequent in some shard themselves. What any shard
finds frequent is marked in a bit table of fixed size. A last pass counts every marked
phrase over all texts exactly, so phrases that a mark lets through by chance do no harm.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.plans.materialize import materialize

# Size of the bit table that all Python workers get: 16 MB. Shards are compared by the first 40 bits of
# hashes, which is more than the table tells apart and takes less room in a shuffle than 64.
MARK_BITS = 27
SHARD_BITS = 40

# Words that a task gathers before it counts them, distinct ones among them, texts and bytes read at a time.
WORDS_AT_ONCE = 3_000_000
DISTINCT_AT_ONCE = 600_000
TEXTS_AT_ONCE = 500
BYTES_AT_ONCE = 2_000_000

# Phrases that a task passes on at a time.
PHRASES_AT_ONCE = 50_000

# Phrases end at . , ; : ! ? and line breaks. The byte FF, which no UTF-8 text holds, stands for such an end.
_END = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + 10 * _END)


class Mining(NamedTuple):
    """``longest``: words in the longest phrase. ``support``: the fewest occurrences of a phrase.
    ``covered``: from this share (in percent) of its occurrences inside one longer phrase on, a phrase
    is dropped. ``shards``: parts of the input that are mined by themselves."""

    longest: int = 3
    support: int = 10
    covered: int = 50
    shards: int = 3

    @property
    def local_support(self) -> int:
        return -(-self.support // self.shards)


class _Numbers(dict):
    """Numbers for words, in the order they come; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({_END: 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def of(self, content: bytes) -> np.ndarray:
        """The numbers of all words of ``content``, with an end after the last."""
        words = content.replace(_END, b" \xff ").split()
        words.append(_END)
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def _counted(batches: Iterator[pa.RecordBatch],
             count: Callable[[_Numbers, str, np.ndarray], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """What ``count`` finds in the texts of each label, given as one array of numbered words, in blocks of bounded
    size. Nothing of a block is kept while the next one is read."""

    def block() -> Iterator[pa.RecordBatch]:
        for label in list(found):
            yield from count(numbers, label, np.concatenate(found.pop(label)))

    numbers, found, size = _Numbers(), defaultdict(list), 0
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            texts = defaultdict(list)
            rows = batch.slice(start, TEXTS_AT_ONCE)
            for label, text in zip(rows["label"].to_pylist(), rows["text"].cast(pa.binary()).to_pylist()):
                texts[label].append(text or b"")
            for label, own in texts.items():
                content, at = b"\n".join(own).translate(_PLAIN), 0
                while at < len(content):  # cut between pieces, so that one long text needs little memory
                    end = content.find(_END, at + BYTES_AT_ONCE)
                    end = len(content) if end < 0 else end
                    words = numbers.of(content[at:end])
                    found[label].append(words)
                    size, at = size + len(words), end
                    if size > WORDS_AT_ONCE or len(numbers) > DISTINCT_AT_ONCE:
                        yield from block()
                        numbers, size = _Numbers(), 0
    yield from block()


def _inside(words: np.ndarray, size: int) -> np.ndarray:
    """Where ``size`` words in a row lie within one piece."""
    places = max(len(words) - size + 1, 0)
    return np.logical_and.reduce([words[i:i + places] > 0 for i in range(size)])


class _Marks:
    """Hashes of phrases, and a table that tells which hashes are marked."""

    def __init__(self, table: np.ndarray):
        self.table = table

    def hashes(self, label: str, numbers: _Numbers, words: np.ndarray, longest: int) -> Iterator[np.ndarray]:
        """For 1, 2, ... words, the hash of the phrase that begins at each place."""
        known = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))[words]
        code = np.full(len(words), xxhash.xxh3_64_intdigest(label), np.uint64)
        for i in range(longest):
            code = code[:len(words) - i] ^ known[i:]
            code *= np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(32)
            yield code

    def has(self, hashes: np.ndarray) -> np.ndarray:
        bit = (hashes >> np.uint64(64 - MARK_BITS)).astype(np.uint32)
        marked = self.table.astype("<u8", copy=False).view(np.uint8)[bit >> np.uint32(3)]
        marked >>= (bit & np.uint32(7)).astype(np.uint8)
        return marked & np.uint8(1) == 1


def _frequent_somewhere(texts: DataFrame, size: int, marks: _Marks, mining: Mining) -> np.ndarray:
    """A bit table of the phrases of ``size`` words that are frequent in at least one shard."""

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % mining.shards

        def count(numbers: _Numbers, label: str, words: np.ndarray) -> Iterator[pa.RecordBatch]:
            wanted = _inside(words, size)
            for length, hashes in enumerate(marks.hashes(label, numbers, words, size), 1):
                if length == size - 1:
                    known = marks.has(hashes)
                    wanted &= known[:-1] & known[1:]
            phrases, n = np.unique(hashes[wanted] >> np.uint64(64 - SHARD_BITS), return_counts=True)
            found_here = pa.RecordBatch.from_arrays([phrases.astype(np.int64) * mining.shards + shard, n], ["phrase", "n"])
            for at in range(0, len(n), PHRASES_AT_ONCE):
                yield found_here.slice(at, PHRASES_AT_ONCE)

        return _counted(batches, count)

    marked = (texts.mapInArrow(mine, "phrase bigint, n bigint").groupBy("phrase")  # of one shard
              .agg(F.sum("n").alias("n")).filter(F.col("n") >= mining.local_support)
              .select(F.expr(f"shiftright(phrase div {mining.shards}, {SHARD_BITS - MARK_BITS})").alias("bit"))
              .groupBy(F.shiftright("bit", 6).alias("place"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits")).toArrow())
    table = np.zeros(1 << MARK_BITS - 6, np.uint64)
    table[marked["place"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
    return table


def _exact_counts(texts: DataFrame, marks: _Marks, mining: Mining) -> DataFrame:
    """How often each marked phrase occurs, as (label, size, phrase, n). Size 0 counts all words."""

    def rows(label: str, size: int, phrases: list[bytes], n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([label] * len(n), pa.string()), np.full(len(n), size, np.int32),
                                           pa.array(phrases, pa.binary()), n], ["label", "size", "phrase", "n"])

    def count(numbers: _Numbers, label: str, words: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield rows(label, 0, [b""], np.array([np.count_nonzero(words)]))
        names, keys = list(numbers), np.zeros(len(words), np.int64)
        for size, hashes in enumerate(marks.hashes(label, numbers, words, mining.longest), 1):
            # Equal phrases, and no others, get equal keys, which fit in 63 bits.
            keys = keys[:len(hashes)] * len(numbers) + words[size - 1:]
            if 3 <= size < mining.longest:
                keys = np.unique(keys, return_inverse=True)[1]
            places = np.flatnonzero(_inside(words, size) & marks.has(hashes))
            places = places[np.argsort(keys[places])].astype(np.int32)
            starts = np.flatnonzero(np.diff(keys[places], prepend=-1))
            n = np.diff(starts, append=len(places))
            for at in range(0, len(n), PHRASES_AT_ONCE):
                some = places[starts[at:at + PHRASES_AT_ONCE]]
                parts = [map(names.__getitem__, words[some + i].tolist()) for i in range(size)]
                yield rows(label, size, list(map(b" ".join, zip(*parts))), n[at:at + PHRASES_AT_ONCE])

    return (texts.mapInArrow(lambda batches: _counted(batches, count), "label string, size int, phrase binary, n bigint")
            .groupBy("label", "size", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
            .filter((F.col("size") == 0) | (F.col("n") >= mining.support)))


def _parts(longest: int, build: Callable[[int, int], list[Column]]) -> Column:
    """An array of what ``build(size, k)`` gives for phrases of each size, cut after k words."""
    choice = F
    for size in range(2, longest + 1):
        choice = choice.when(F.col("size") == size, F.array(*[part for k in range(1, size) for part in build(size, k)]))
    return choice


def collocations(texts: DataFrame, text: str = "text", label: str = "lang", mining: Mining = Mining()) -> DataFrame:
    """Every phrase of 2 to ``longest`` words with enough occurrences that no longer phrase covers, with how strongly
    its words belong together, separately for each label.

    Words stand between spaces and tabs, with A-Z in lower case; phrases do not cross ``.,;:!?`` or line breaks.
    Returns ``label`` (``und`` for rows without one), ``phrase``, its occurrences ``a``, those of its two parts ``l`` and
    ``r``, all words of the label ``n``, and ``score``: 1,000,000 a² / (l r), rounded down, for the cut where that is
    least (the earliest of equal ones). Null and empty texts hold no words; repeated rows count each time.
    """
    rows = texts.select(F.coalesce(F.col(label).cast("string"), F.lit("und")).alias("label"), F.col(text).alias("text"))
    marks = _Marks(np.zeros(1 << MARK_BITS - 6, np.uint64))
    for size in range(1, mining.longest + 1):
        marks = _Marks(marks.table | _frequent_somewhere(rows, size, marks, mining))
    counts = materialize(_exact_counts(rows, marks, mining))

    phrases = counts.filter("size > 1").withColumn("words", F.split("phrase", " "))

    def joined(start: int, length: int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.select("label", "phrase", F.col("n").alias("a"), F.explode(_parts(mining.longest, lambda size, k: [
        F.struct(F.lit(k).alias("k"), joined(1, k).alias("left"), joined(k + 1, size - k).alias("right"))])).alias("cut"))
    known = counts.filter("size > 0")
    score = F.expr("CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) * 1000000 div "
                   "(CAST(l AS DECIMAL(15,0)) * CAST(r AS DECIMAL(15,0)))")
    scored = (cuts.select("label", "phrase", "a", "cut.*")
              .join(known.select("label", F.col("phrase").alias("left"), F.col("n").alias("l")), ["label", "left"])
              .join(known.select("label", F.col("phrase").alias("right"), F.col("n").alias("r")), ["label", "right"])
              .groupBy("label", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("least")))

    longer = phrases.filter("size > 2").select("label", F.col("n").alias("longer"), F.explode(F.array_distinct(_parts(
        mining.longest, lambda size, k: [joined(i, k) for i in range(1, size - k + 2) if k > 1]))).alias("phrase"))
    covered = longer.groupBy("label", "phrase").agg(F.max("longer").alias("longer"))
    # A row per label, written so that Spark sees how small it is and need not gather the phrases of a label.
    totals = materialize(counts.filter("size = 0").select("label", "n"))
    return (scored.join(covered, ["label", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < mining.covered * F.col("a")))
            .join(totals, "label")
            .select("label", "phrase", "a", "least.l", "least.r", "n", "least.score"))


def strongest(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` phrases of each label with their ``rank``: by score, then occurrences, then phrase."""
    order = Window.partitionBy("label").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
