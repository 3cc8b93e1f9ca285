import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.benchmark_hits import benchmark_hits, benchmark_passes, hit_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window):
    found, hit, named = words(text), set(), set()
    for item, content in items:
        own = words(content)
        size = min(window, len(own))
        strings = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(found)):
            if tuple(found[i:i + size]) in strings:
                hit |= set(range(i, i + size))
                named |= {str(item)} if item is not None else set()
    return len(found), len(hit), sorted(named)


@pytest.mark.parametrize("words_per_pass", [10_000, 8])
def test_equals_brute_force(spark, words_per_pass):
    rng = random.Random(3)
    some = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(["a", "B", "é", "7", "Ä1"]) for _ in range(n))
    items = [(i, some(rng.choice([0, 1, 3, 4, 6, 9]))) for i in range(12)] + [(3, None), (None, "b b b b"), (99, "a a 7 B")]
    texts = [some(n) for n in (0, 1, 2, 5, 30, 30, 60, 400)] + [None, "...", items[5][1]]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    passes = benchmark_passes(benchmark, words_per_pass=words_per_pass)
    assert (len(passes) > 1) == (words_per_pass == 8)
    found = docs.select("text", benchmark_hits(F.col("text"), passes, window=4).alias("f"))
    for row in found.select("text", "f", hit_words(F.col("f")).alias("n")).collect():
        assert (row.f.n_words, row.n, row.f["items"]) == brute_force(row.text, items, 4)


def test_empty_benchmark(spark):
    docs = spark.createDataFrame([("a b",)], "text string")
    none = spark.createDataFrame([], "item_id int, text string")
    row = docs.select(benchmark_hits(F.col("text"), benchmark_passes(none)).alias("f")).first()
    assert (row.f.n_words, row.f.hits, row.f["items"]) == (2, [], [])
