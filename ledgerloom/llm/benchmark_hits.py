"""Finds passages of benchmark items in whole texts.

A text is read as words. Every window of consecutive item words is a search string, and all
strings are searched at once by a Wu-Manber scan whose symbols are words: the last two words
below the scan head tell how far it may move without missing any string, a suffix table
names the strings that may end there, and comparing them word by word confirms a hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10

# Item words searched in one pass over the documents; a larger benchmark takes more passes.
WORDS_PER_PASS = 2_000_000

HITS = "struct<n_words:bigint,hits:array<struct<first:bigint,end:bigint>>,items:array<string>>"

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, ASCII letters (lower-cased) and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class SearchStrings:
    """Shift and suffix tables of search strings that all have ``length`` words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str | None]]] = {}

    def add(self, string: tuple[bytes, ...], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block, move = string[end - self.block:end], self.length - end
            self.shift[block] = min(move, self.shift.get(block, self.furthest))
        self.ending.setdefault(string[-self.block:], {}).setdefault(string, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str | None]]]:
        """First word, end and items of every occurrence, by rising position."""
        end, length, block = self.length, self.length, self.block
        shift, furthest = self.shift.get, self.furthest
        while end <= len(words):
            below = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            move = shift(below, furthest)
            if move:
                end += move
                continue
            string = tuple(words[end - length:end])
            items = self.ending[below].get(string)
            if items:
                yield end - length, end, items
            end += 1


def search_tables(items: Iterable[tuple[object, str | None]], window: int) -> list[SearchStrings]:
    """Tables for the windows of (item id, text) rows, one for each length of window. Items
    shorter than ``window`` words are one string each; items without words are none."""
    tables: dict[int, SearchStrings] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        if length:
            table = tables.setdefault(length, SearchStrings(length))
            for i in range(len(words) - length + 1):
                table.add(tuple(words[i:i + length]), None if item is None else str(item))
    return list(tables.values())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of word ranges as ranges that don't touch."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def benchmark_passes(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                     words_per_pass: int = WORDS_PER_PASS) -> list[list[tuple[object, str]]]:
    """The benchmark's rows in groups of at most ``words_per_pass`` words (or one longer
    item), so that the tables of a pass have a bounded size. The rows stream through the
    driver and only the texts are kept."""
    groups, size = [[]], 0
    for item, content in benchmark.select(item_id, text).toLocalIterator():
        n = len(words_of(content))
        if n:
            if size and size + n > words_per_pass:
                groups.append([])
                size = 0
            groups[-1].append((item, content))
            size += n
    return groups


def benchmark_hits(text: Column, passes: list[list[tuple[object, str]]],
                   window: int = WINDOW_WORDS) -> Column:
    """What each whole text shares with benchmark items.

    Returns a struct: ``n_words`` of the text; ``hits``, the ranges of its words (from 0, end
    exclusive, merged and sorted) that occurrences of item windows cover; ``items``, the
    sorted ids, as strings, of the items with such windows. A null or empty text has no words and no
    hits. Items that repeat a text are all named; an item with a null id counts as a hit and
    is not named.
    """
    found = [_hits_of_pass(text, items, window) for items in passes]
    if len(found) == 1:
        return found[0]
    joined = F.array(*found)
    spans = F.sort_array(F.flatten(F.transform(joined, lambda p: p["hits"])))
    last = F.element_at
    union = F.aggregate(
        spans, F.slice(spans, 1, 0),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["first"] <= F.try_element_at(done, F.lit(-1))["end"]),
            F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
                last(done, -1)["first"].alias("first"),
                F.greatest(last(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform(joined, lambda p: p["items"]))))
    return F.struct(found[0]["n_words"].alias("n_words"), union.alias("hits"), items.alias("items"))


def _hits_of_pass(text: Column, items: list[tuple[object, str]], window: int) -> Column:
    @F.pandas_udf(HITS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = search_tables(items, window)
        for texts in batches:
            columns = defaultdict(list)
            for content in texts:
                words = words_of(content)
                spans, named = [], set()
                for table in tables:
                    for first, end, ids in table.find(words):
                        spans.append((first, end))
                        named |= ids
                columns["n_words"].append(len(words))
                columns["hits"].append([{"first": a, "end": b} for a, b in merged(spans)])
                columns["items"].append(sorted(named - {None}))
            yield pd.DataFrame(columns, columns=["n_words", "hits", "items"])

    return search(text)


def hit_words(found: Column) -> Column:
    """How many words of a text lie inside any occurrence."""
    return F.aggregate(found["hits"], F.lit(0).cast("bigint"),
                       lambda n, s: n + s["end"] - s["first"])
