import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.llm.spelling_variants import Spelling, letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words, spelling):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= spelling.letters and n >= spelling.support}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= spelling.ratio * counts[w]:
            form[w] = best
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return rows


def made_up_words():
    """Words of a few letters, and some of over 64, with letters dropped, added or replaced."""
    rng = random.Random(3)
    letters = "abéÿ"
    starts = ["".join(rng.choice(letters) for _ in range(n)) for n in [1, 4, 5, 5, 6, 7, 70, 130, 131]]
    words = []
    for _ in range(3_000):
        word = rng.choice(starts)
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            i = rng.randrange(len(word) + 1)
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice(letters) + word[i:],
                               word[:i] + rng.choice(letters) + word[i + 1:]])
        words.append(word)
    chain = ["abcde"] * 3 + ["abcdef"] * 6 + ["abcdefg"] * 12 + ["abcdefgh"] * 24
    return [*words, *chain, "", None, *["ab" * 5_000] * 3, *["ab" * 4_999 + "a"] * 9]


def test_equals_comparing_all_pairs(spark):
    words = made_up_words()
    for spelling in (Spelling(), Spelling(letters=1, support=1, ratio=3)):
        some = [w for w in words if spelling.support > 1 or len(w or "") < 200]
        rows = spelling_variants(spark.createDataFrame([(w, 1) for w in some], "word string, form int").repartition(3),
                                 spelling=spelling)
        found = list(map(tuple, rows.select("word", "form", "root", "n", "n_near", "form_n").collect()))
        want = plain_variants(some, spelling)
        assert set(found) == want and len(found) == len(want)
        assert any(form != root and form for _, form, root, *_ in want)


def test_blocks_that_span_batches(spark):
    words = [f"{a}{b}ord{c}" for a in "abcdefgh" for b in "abcdefgh" for c in "abcdefgh"]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = spelling_variants(spark.createDataFrame([(w,) for w in words * 3], "word string")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {r.n_near for r in rows} == {21} and len(rows) == 512


def test_letter_runs_and_empty_table(spark):
    df = spark.createDataFrame([("Été, L'ÉTÉ x×y Ω9ÿ",), ("",), (None,)], "text string")
    assert [r[0] for r in df.select(letter_runs(F.col("text"))).collect()] == [
        ["Été", "l", "ÉtÉ", "x×y", "ÿ"], [], None]
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
