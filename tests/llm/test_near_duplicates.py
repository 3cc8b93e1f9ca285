import random

from pyspark.sql import functions as F

from ledgerloom.llm import near_duplicates as near_duplicates_module
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.near_duplicates import Likeness, near_duplicates


def groups_of(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_equal_a_plain_search(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(rng.randint(50, 140), rng.randint(50, 140)) for _ in range(60)]
    rows = [*links, (7, 7), (None, 3), links[0]]
    found = dict(map(tuple, connected_components(spark.createDataFrame(rows, "a bigint, b bigint")).collect()))
    nodes = {n for a, b in links for n in (a, b) if a != b}
    assert found == groups_of(links, nodes)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_equals_brute_force(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = [" ".join(word() for _ in range(80)) for _ in range(12)]
    for _ in range(60):  # copies, and copies with some words changed, also of other copies
        changed = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 3, 6])):
            changed[rng.randrange(len(changed))] = word()
        texts.append(rng.choice([" ", "\n "]).join(changed).upper())
    texts += ["", None, " \t ", "one", "ONE", "one two", "far " * 20_000]
    rows = [(i, t, True) for i, t in enumerate(texts)]
    sets = []
    for t in texts:
        own = (t or "").lower().split()
        sets.append({tuple(own[i:i + 2]) for i in range(max(len(own) - 1, 1))} if own else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = groups_of(links, range(len(texts)))
    # A column of the given table has the name of a column of the result.
    docs = spark.createDataFrame(rows + rows[:3], "doc_id bigint, text string, kept boolean")
    found = near_duplicates(docs, likeness=Likeness(shingle_words=2)).collect()
    assert len(found) == len(rows) + 3
    for row in found:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), want[row.doc_id])
        assert row.kept == (row.component_id == row.doc_id)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_variants_below_the_threshold_are_not_all_compared(spark, monkeypatch):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))

    def changed(words, n):
        words = list(words)
        for place in rng.sample(range(len(words)), n):
            words[place] = word()
        return words

    base = [word() for _ in range(200)]
    variants = [changed(base, 13) for _ in range(300)]  # two of them share about two thirds of their word pairs
    variants += [changed(v, 3) for v in variants[::10]] + [base]
    sets = [set(zip(v, v[1:])) for v in variants]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    assert 30 <= len(links) < 100
    compared = spark.sparkContext.accumulator(0)

    def count_and_agree(a, b, likeness):
        return F.udf(lambda x, y: compared.add(1) is None, "boolean")(a, b)

    monkeypatch.setattr(near_duplicates_module, "_sketches_agree", count_and_agree)
    docs = spark.createDataFrame([(i, " ".join(v)) for i, v in enumerate(variants)], "doc_id bigint, text string")
    found = near_duplicates(docs, likeness=Likeness(shingle_words=2)).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_of(links, range(len(variants)))
    assert compared.value < 20 * len(variants)  # of 54,615 pairs


def test_variants_with_many_changes_meet_few_others(spark, monkeypatch):
    rng = random.Random(5)
    known = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(100)]
    base = [rng.choice(known) for _ in range(150)]
    texts = []
    for i in range(400):  # most are near the base, every fourth is near none, but has its changes in common with many
        words = list(base)
        for place in rng.sample(range(len(words)), 21 if i % 4 == 0 else rng.randint(1, 7)):
            words[place] = rng.choice(known)
        texts.append(words)
    sets = [set(zip(t, t[1:])) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    compared = spark.sparkContext.accumulator(0)

    def count_and_agree(a, b, likeness):
        return F.udf(lambda x, y: compared.add(1) is None, "boolean")(a, b)

    monkeypatch.setattr(near_duplicates_module, "_sketches_agree", count_and_agree)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = near_duplicates(docs, likeness=Likeness(shingle_words=2)).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_of(links, range(len(texts)))
    assert compared.value < 10 * len(texts)  # of 79,800 pairs
