"""Finds near-duplicate texts: MinHash sketches, verified links and connected components.

Texts are compared as sets of word shingles. The work runs over ever fewer texts:

1. Each text gets a sketch: the minima of many universal hash functions over its shingles,
   and from them one key for each band of minima. Texts with the same words share one class.
2. Classes that share a band key are candidates. Each links to the smallest class of its
   bucket if their sketches agree well enough and their full shingle sets confirm it.
3. Buckets that still hold several components get another head, a text nearby that shares most
   buckets with others. If that leaves members apart from it, they are compared by how they
   differ from the head: two texts that are near each other, but not both near the head, differ from it in
   the same shingles. So only texts that can share enough differences, judged by the rarest they share, are compared.

No step gathers a bucket in one place, and no bucket is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.plans.materialize import materialize

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Words whose hashes a Python worker remembers.
REMEMBERED_WORDS = 300_000


class Likeness(NamedTuple):
    """When texts count as near duplicates, and how candidates are found.

    ``percent`` is the least share, in whole percent, of common shingles among all shingles of
    two texts. With 25 bands of 5 minima, two texts with 80 % share a band with a
    probability of 0.99995. ``slack`` is how far the agreement of two sketches may lie below
    ``percent`` before full sets are compared: four standard deviations.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 25
    minima_per_band: int = 5
    slack: float = 0.15


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def words_of(text: str | None) -> list[bytes]:
    """What stands between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_LOWER).split()


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """64-bit hashes of the distinct runs of ``size`` words, sorted. A shorter text is one
    shingle; a text without words has none."""
    words = words_of(text)
    if not words:
        return np.zeros(0, np.uint64)
    if len(_HASHES) > REMEMBERED_WORDS:
        _HASHES.clear()
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i:i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` universal hash functions (a * x + b on 64 bits, upper half), the
    smallest value over the shingles."""
    random = np.random.default_rng(20)
    factors = random.integers(1, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 1 << 63, count, dtype=np.uint64)
    out = np.full(count, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), 2048):
        part = shingles[start:start + 2048]
        values = factors[:, None] * part + shifts[:, None]
        np.minimum(out, (values.min(axis=1) >> np.uint64(32)).astype(np.uint32), out=out)
    return out


def sketches(text: Column, likeness: Likeness) -> Column:
    """A struct for each whole text: ``n_shingles``; ``words``, a fingerprint of its sequence of
    words; ``bands``, a key for each band; ``minima``, the sketch as bytes. A text without
    words has no fingerprint, bands or minima."""

    @F.pandas_udf("struct<n_shingles:bigint,words:binary,bands:array<bigint>,minima:binary>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def one(content: str | None) -> tuple:
            shingles = shingle_set(content, likeness.shingle_words)
            if not len(shingles):
                return 0, None, None, None
            least = minima(shingles, likeness.bands * likeness.minima_per_band)
            bands = [xxhash.xxh3_64_intdigest(row.tobytes(), seed=i) - (1 << 63)
                     for i, row in enumerate(least.reshape(likeness.bands, -1))]
            words = xxhash.xxh3_128_digest(b" ".join(words_of(content)))
            return len(shingles), words, np.array(bands, np.int64), least.astype(np.uint16).tobytes()

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts],
                               columns=["n_shingles", "words", "bands", "minima"])

    return sketch(text)


def _sketches_agree(a: Column, b: Column, likeness: Likeness) -> Column:
    @F.pandas_udf("boolean")
    def agree(left: pd.Series, right: pd.Series) -> pd.Series:
        least = likeness.percent / 100 - likeness.slack
        return pd.Series([(np.frombuffer(x, np.uint16) == np.frombuffer(y, np.uint16)).mean() >= least
                          for x, y in zip(left, right)], dtype=bool)

    return agree(a, b)


def _sets_agree(id_a: Column, text_a: Column, text_b: Column, likeness: Likeness) -> Column:
    @F.pandas_udf("boolean")
    def agree(ids: pd.Series, left: pd.Series, right: pd.Series) -> pd.Series:
        found, last, ours = [], None, None
        for key, x, y in zip(ids, left, right):
            if ours is None or key != last:  # one text meets many others in a row
                last, ours = key, shingle_set(x, likeness.shingle_words)
            others = shingle_set(y, likeness.shingle_words)
            both = len(np.intersect1d(ours, others, assume_unique=True))
            found.append(100 * both >= likeness.percent * (len(ours) + len(others) - both))
        return pd.Series(found, dtype=bool)

    return agree(id_a, text_a, text_b)


def _differences(head: Column, head_text: Column, text: Column, likeness: Likeness) -> Column:
    """The shingles that only one of a text and its head has."""

    @F.pandas_udf("array<bigint>")
    def differ(heads: pd.Series, head_texts: pd.Series, texts: pd.Series) -> pd.Series:
        found, last, theirs = [], None, None
        for key, x, y in zip(heads, head_texts, texts):
            if theirs is None or key != last:  # one head meets many texts in a row
                last, theirs = key, shingle_set(x, likeness.shingle_words)
            ours = shingle_set(y, likeness.shingle_words)
            found.append(np.setxor1d(ours, theirs, assume_unique=True).view(np.int64))
        return pd.Series(found)

    return differ(head, head_text, text)


def _pairs_by_differences(members: DataFrame, texts: DataFrame, likeness: Likeness) -> DataFrame:
    """Pairs (a, b) that may be near each other, among ``members`` of the same head that lie in different
    components. ``members`` has head, head_shingles, doc_id, n_shingles, component and apart: whether the component
    is not the head's.

    With sets X, Y and the head Z, X and Y are near if they differ in at most k (|X| + |Y|) shingles, where k is
    (100 - percent) / (100 + percent). If X differs from Z in p shingles and Y in q, they then share at least
    (p - k |X| + q - k |Y|) / 2 of these differences. Counted from the rarest, the first one they share has all others
    behind it. So texts only meet in a difference that has enough others behind it on both sides.
    """
    near, far = 100 + likeness.percent, 100 - likeness.percent
    differing = materialize(
        members.join(texts.toDF("doc_id", "text"), "doc_id").join(texts.toDF("head", "head_text"), "head")
        .withColumn("found", _differences(F.col("head"), F.col("head_text"), F.col("text"), likeness))
        .select(*members.columns, (near * F.size("found").cast("bigint") - far * F.col("n_shingles")).alias("distance"),
                F.explode("found").alias("shingle")))
    # Differences that no other text has can't be shared. They are the rarest, so none of them is behind another.
    common = differing.groupBy("head", "shingle").agg(F.count("*").alias("n")).filter("n > 1")
    ranked = (differing.join(common, ["head", "shingle"]).groupBy(*members.columns, "distance")
              .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shingles")))
    # What is apart from the head has a distance above far * head_shingles, so others need this many to share with it.
    known = materialize(
        ranked.select("*", F.posexplode("shingles").alias("place", "difference"))
        .withColumn("shared", 2 * near * (F.size("shingles") - F.col("place")).cast("bigint"))
        .select(*members.columns, "distance", "difference.shingle", "shared",
                (F.col("shared") > F.col("distance") + far * F.col("head_shingles")).alias("early")))
    a, b = known.filter("apart").alias("a"), known.filter("early").alias("b")
    return (a.join(b, (F.col("a.head") == F.col("b.head")) & (F.col("a.shingle") == F.col("b.shingle"))
                   & (F.col("a.component") != F.col("b.component"))
                   & (F.least("a.shared", "b.shared") >= F.col("a.distance") + F.col("b.distance"))
                   & _sizes_agree(F.col("a.n_shingles"), F.col("b.n_shingles"), likeness)
                   & (~F.col("b.apart") | (F.col("a.early") & (F.col("a.doc_id") < F.col("b.doc_id")))))
            .select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")))


def _sizes_agree(a: Column, b: Column, likeness: Likeness) -> Column:
    """Whether sets of these sizes can be alike enough at all."""
    return 100 * F.least(a, b) >= likeness.percent * F.greatest(a, b)


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    likeness: Likeness = Likeness()) -> DataFrame:
    """One row for each row of ``documents``: its ``doc_id``, ``n_shingles`` (the size of its
    set), ``component_id`` (the smallest id that links reach, its own included) and ``kept``
    (whether that is its own).

    Null and empty texts and texts of white space have no shingles and link to nothing.
    Rows that repeat an id and a text all get the same result. A row with a null id is kept
    unless its text is near that of another row with an id. No other columns are read.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = materialize(rows.select("doc_id", sketches(F.col("text"), likeness).alias("s"))
                        .select("doc_id", "s.*"))
    classes = materialize(found.filter("words IS NOT NULL AND doc_id IS NOT NULL").groupBy("words")
                          .agg(F.min(F.struct("doc_id", "n_shingles", "bands", "minima")).alias("first"))
                          .select("words", "first.*"))

    keyed = classes.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = (keyed.groupBy("band").agg(F.min(F.struct("doc_id", "n_shingles")).alias("head"), F.count("*").alias("n"))
               .filter("n > 1").select("band", "head"))
    members = materialize(keyed.join(buckets, "band"))

    wanted = members.select("doc_id").distinct()
    candidates = materialize(
        rows.join(wanted, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
        .join(classes.select("doc_id", "minima"), "doc_id"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        sketched = candidates.select("doc_id", "minima")
        likely = (pairs.distinct()
                  .join(sketched.toDF("a", "minima_a"), "a").join(sketched.toDF("b", "minima_b"), "b")
                  .filter(_sketches_agree(F.col("minima_a"), F.col("minima_b"), likeness)).select("a", "b"))
        texts = candidates.select("doc_id", "text")
        return (likely.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
                .filter(_sets_agree(F.col("a"), F.col("text_a"), F.col("text_b"), likeness))
                .select("a", "b"))

    links = materialize(confirmed(
        members.filter((F.col("doc_id") != F.col("head.doc_id"))
                       & _sizes_agree(F.col("n_shingles"), F.col("head.n_shingles"), likeness))
        .select(F.col("head.doc_id").alias("a"), F.col("doc_id").alias("b"))))
    groups = connected_components(links)

    # Buckets with several components get another head: of the texts that their members meet in any
    # bucket, the one that shares most buckets with others. So variants of one text have one head.
    placed = _with_component(members.select("band", "doc_id", "n_shingles"), groups, "doc_id", "component")
    mixed = (placed.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("least"),
                                        F.max("component").alias("most")).filter("least <> most").select("band", "n"))
    placed = materialize(placed.join(mixed, "band"))
    met = placed.groupBy("doc_id").agg(F.sum("n").alias("met"))
    itself = placed.join(met, "doc_id").select("doc_id", F.struct("met", "doc_id", "n_shingles", "component").alias("head"))

    def first_of_buckets(known: DataFrame) -> DataFrame:
        return placed.select("band", "doc_id").join(known, "doc_id").groupBy("band").agg(F.max("head").alias("head"))

    around = (placed.select("band", "doc_id").join(first_of_buckets(itself.distinct()), "band")
              .groupBy("doc_id").agg(F.max("head").alias("head")))
    heads = first_of_buckets(around)
    headed = materialize(placed.join(heads, "band").select("head", "doc_id", "n_shingles", "component").distinct())
    more = materialize(confirmed(
        headed.filter((F.col("component") != F.col("head.component"))
                      & _sizes_agree(F.col("n_shingles"), F.col("head.n_shingles"), likeness))
        .select(F.col("head.doc_id").alias("a"), F.col("doc_id").alias("b"))))
    if not more.isEmpty():
        links = links.union(more)
        groups = connected_components(links)

    # Members that are still apart from their head meet those that differ from it in the same way.
    placed = headed.select(F.col("head.doc_id").alias("head"), F.col("head.n_shingles").alias("head_shingles"),
                           "doc_id", "n_shingles")
    placed = _with_component(placed, groups, "doc_id", "component")
    placed = materialize(_with_component(placed, groups, "head", "head_component").select(
        "head", "head_shingles", "doc_id", "n_shingles", "component",
        (F.col("component") != F.col("head_component")).alias("apart")))
    unsettled = placed.join(placed.filter("apart").select("head").distinct(), "head", "left_semi")
    more = materialize(confirmed(_pairs_by_differences(unsettled, candidates.select("doc_id", "text"), likeness)))
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    named = _with_component(classes.select("words", "doc_id"), groups, "doc_id", "component_id")
    result = found.select("doc_id", "n_shingles", "words").join(
        named.select("words", "component_id"), "words", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _with_component(rows: DataFrame, groups: DataFrame, node: str, name: str) -> DataFrame:
    """``rows`` with the component of the id in column ``node``, which is itself if unlinked."""
    return (rows.join(groups.toDF(node, name), node, "left")
            .withColumn(name, F.coalesce(name, node)))
