import random
import re
import tracemalloc
from collections import Counter, defaultdict
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa

from ledgerloom.llm import collocations as collocations_module
from ledgerloom.llm.collocations import MARK_BITS, Mining, _exact_counts, _Marks, collocations, strongest


def plain_collocations(rows, support):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    found = set()
    for lang, own in counts.items():
        for phrase, a in own.items():
            if len(phrase) < 2 or a < support:
                continue
            if any(100 * n >= 50 * a for longer, n in own.items()
                   if len(longer) > len(phrase) and n >= support
                   and phrase in [longer[i:i + len(phrase)] for i in range(len(longer))]):
                continue
            score, _, l, r = min((1_000_000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]],
                                  own[phrase[k:]]) for k in range(1, len(phrase)))
            found.add((lang, " ".join(phrase), a, l, r, totals[lang], score))
    return found


def made_up_texts():
    rng = random.Random(5)
    words = ["a", "b", "Be", "É", "é", "naïve", "東京", "x\x00", "don't", "\x1f", *"cdefgh"]
    rows = []
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(40))
        rows.append((rng.choice(["en", "en", "de", None]), text))
    return [*rows, *rows[:5], ("en", None), ("en", ""), ("fr", " . "), (None, None), ("en", "far out " * 5_000)]


def test_equals_plain_counting(spark):
    rows = made_up_texts()
    texts = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], "lang string, text string, n int")
    found = collocations(texts.repartition(7)).select("label", "phrase", "a", "l", "r", "n", "score").collect()
    want = plain_collocations(rows, support=10)
    assert len(want) > 50
    assert set(map(tuple, found)) == want and len(found) == len(want)


def test_other_lengths_and_few_shards(spark):
    rows = [("en", "new york city hall is in new york city. " * 4), ("en", "york hall")]
    texts = spark.createDataFrame(rows, "lang string, text string")
    found = {r.phrase for r in collocations(texts, mining=Mining(longest=4, support=4, shards=1)).collect()}
    assert found == {"city hall is in", "hall is in new", "is in new york", "in new york city",
                     "york city hall is", "new york city hall"}


def test_rank_and_empty_table(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert strongest(collocations(empty), 5).collect() == []
    texts = spark.createDataFrame([("en", "b c, a c, b c, a c. " * 10)], "lang string, text string")
    assert [(r.rank, r.phrase) for r in strongest(collocations(texts), 1).collect()] == [(1, "a c")]


def test_tasks_pass_phrases_on_in_parts(spark):
    texts = MagicMock()
    _exact_counts(texts, _Marks(np.full(1 << MARK_BITS - 6, (1 << 64) - 1, np.uint64)), Mining())
    task = texts.mapInArrow.call_args[0][0]
    words = pa.RecordBatch.from_pydict({"label": ["en"], "text": [" ".join(map(str, range(120_000)))]})
    sizes = [len(part) for part in task(iter([words]))]
    assert max(sizes) <= 50_000 and sum(sizes) == 1 + 120_000 + 119_999 + 119_998


def test_tasks_keep_nothing_of_texts_they_have_counted(spark, monkeypatch):
    monkeypatch.setattr(collocations_module, "WORDS_AT_ONCE", 100_000)
    texts = MagicMock()
    _exact_counts(texts, _Marks(np.zeros(1 << MARK_BITS - 6, np.uint64)), Mining())
    task = texts.mapInArrow.call_args[0][0]
    held = []

    def batches():
        for start in (0, 200_000):
            held.append(tracemalloc.get_traced_memory()[0])
            yield pa.RecordBatch.from_pydict({"label": ["en"], "text": [" ".join(map(str, range(start, start + 120_000)))]})
        held.append(tracemalloc.get_traced_memory()[0])

    tracemalloc.start()
    try:
        assert sum(part["n"][0].as_py() for part in task(batches())) == 240_000
    finally:
        tracemalloc.stop()
    assert max(held) - held[0] < 4_000_000  # a block has 120,000 distinct words, which take over 10 MB
