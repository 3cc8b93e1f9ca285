"""Groups words with the more common word that they may be a misspelling of.

Two words are near if one letter inserted, deleted or replaced turns one into the other: what
they have in common at their start and at their end then reaches all but one letter of the longer.

Each word is cut into segments of one letter (longer ones in words of over 64 letters). Near words
agree in all but the segment where they first differ, so each word goes to one block for every
segment, keyed by the rest of it, and only words of one block are compared. Words of up to 64
letters share a block with at most one other for each letter in that place, or two in a row, so no block
grows with the vocabulary. Workers compare the words of many blocks at once, as padded
matrices of code points.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.materialize import materialize

SEGMENTS = 64

# Code points in the matrices that a worker compares at once.
LETTERS_AT_ONCE = 4_000_000


class Spelling(NamedTuple):
    """``letters``: the fewest letters of a word. ``support``: its fewest occurrences.
    ``ratio``: how many times as common the right form has to be."""

    letters: int = 5
    support: int = 3
    ratio: int = 2


def letter_runs(text: Column) -> Column:
    """The unbroken runs of Latin letters (A to Z and U+00C0 to U+00FF) of whole texts, with only A-Z in lower case.
    A null text gives null."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, capitals, capitals.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def common_ends(first: np.ndarray, second: np.ndarray, length: int, longer: bool) -> tuple[np.ndarray, np.ndarray]:
    """How many code points the words in each pair of rows share at their start and at their end.

    The words of ``first`` have ``length`` code points, those of ``second`` one more if ``longer``.
    """
    def leading(same: np.ndarray) -> np.ndarray:
        return np.where(same.all(axis=1), length, same.argmin(axis=1))

    start = first[:, :length] == second[:, :length]
    end = first[:, :length] == second[:, int(longer):length + int(longer)]
    return leading(start), leading(end[:, ::-1])


def _near_pairs(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The places of near words among rows sorted by block. Each pair is found in the block of the
    segment where the two first differ, and in no other."""
    keys, lengths = rows["block"].to_numpy(), rows["length"].to_numpy()
    segments, longer = rows["segment"].to_numpy(), rows["longer"].to_numpy()
    words = rows["word"].to_numpy()
    lefts, rights = [], []
    step = 1
    # Compare the whole block of rows with itself, moved by one row, by two rows, and so on.
    while (near := np.flatnonzero(keys[:-step] == keys[step:])).size:
        a, b = near, near + step
        a, b = np.where(longer[a], b, a), np.where(longer[a], a, b)
        fits = ~longer[a] & (lengths[a] == lengths[b]) & (segments[a] == segments[b])
        lefts.append(a[fits])
        rights.append(b[fits])
        step += 1
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (lefts, rights))
    found = [(a[:0], b[:0])]
    for length, more in sorted(set(zip(lengths[a].tolist(), longer[b].tolist()))):
        alike = np.flatnonzero((lengths[a] == length) & (longer[b] == more))
        count = min(length, SEGMENTS)
        starts = np.arange(count) * length // count
        for some in np.array_split(alike, -(-len(alike) * (length + 1) // LETTERS_AT_ONCE)):
            x, y = a[some], b[some]
            letters = [np.array(words[w].tolist(), f"U{length + 1}").view(np.uint32).reshape(-1, length + 1) for w in (x, y)]
            start, end = common_ends(*letters, length, more)
            place = np.searchsorted(starts, np.minimum(start, length - 1), "right") - 1
            fits = (start + end >= length - 1 + more) & (place == segments[x])
            found.append((x[fits], y[fits]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For rows sorted by block: each word's number of near words there, and the most common of them."""
    def found(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = _near_pairs(rows)
        words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        near = pd.DataFrame({"word": words[a], "form": words[b], "form_n": n[b]})
        near = near.sort_values(["form_n", "form"], ascending=[False, True])
        return near.groupby("word", sort=False).agg(
            n_near=("form", "size"), form=("form", "first"), form_n=("form_n", "first")).reset_index()

    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        if not len(rows):
            continue
        whole = rows["block"].to_numpy() != rows["block"].iloc[-1]  # the last block may go on
        rest = rows[~whole]
        yield found(rows[whole])
    if rest is not None:
        yield found(rest)


def _blocks(words: DataFrame) -> DataFrame:
    """A row for each block that a word belongs to: as one of the shorter words there, and as a longer one."""
    def keyed(longer: bool) -> DataFrame:
        length = F.length("word") - int(longer)
        count = F.least(length, F.lit(SEGMENTS))
        start, after = (F.floor((F.col("segment") + i) * F.col("length") / F.col("count")).cast("int") for i in (0, 1))
        rest = F.concat(F.substring("word", F.lit(1), start), F.lit(" "),
                        F.substring("word", after + 1 + int(longer), F.col("length")))
        return (words.select("word", "n", length.alias("length"), count.alias("count"),
                             F.explode(F.sequence(F.lit(0), count - 1)).alias("segment"))
                .select(F.xxhash64("length", "segment", rest).alias("block"), "length", "segment",
                        F.lit(longer).alias("longer"), "word", "n"))

    return keyed(False).union(keyed(True).filter("length > 0"))


def spelling_variants(words: DataFrame, word: str = "word", spelling: Spelling = Spelling()) -> DataFrame:
    """One row for each distinct word with enough letters and occurrences, given one row for each occurrence.

    ``n`` counts its occurrences and ``n_near`` its near words. ``form`` is the most common near word (of equally
    common ones, the first by code points), if it occurs at least ``ratio`` times as often, with its count ``form_n``;
    otherwise both are null. ``root`` is where following forms from word to word ends, the word itself if it has no form.
    Null words are left out.
    """
    counts = materialize(words.filter(F.length(word) >= spelling.letters).groupBy(F.col(word).alias("word"))
                         .agg(F.count("*").alias("n")).filter(F.col("n") >= spelling.support))
    near = (_blocks(counts).repartition("block").sortWithinPartitions("block")
            .mapInPandas(_compared, "word string, n_near bigint, form string, form_n bigint")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("most")))
    common = -F.col("most.less") >= spelling.ratio * F.col("n")
    found = materialize(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("most.form")).alias("form"),
        F.when(common, -F.col("most.less")).alias("form_n")))
    roots = _roots(found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follows forms to the last one. Each turn doubles the steps taken, and as every form is more common than the word
    before it, a few turns are enough."""
    while True:
        roots = materialize(forms)
        onward = roots.toDF("root", "next")
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        forms = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
