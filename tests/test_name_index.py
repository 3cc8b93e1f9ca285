import random

from ledgerloom.operators.name_index import nearest_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_equals_comparing_all_names(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcé ") for _ in range(rng.randint(1, 14)))
    known = [(i, word()) for i in range(60)] + [(99, None), (98, ""), (97, "much longer than any other name here")]
    names = [word() for _ in range(80)] + [known[3][1], known[3][1], "", None, "zzzzzzzzzzzzzzzzzzzz"]
    found = nearest_names(spark.createDataFrame([(n,) for n in names], "name string"),
                          spark.createDataFrame(known, "known_id bigint, known_name string")).collect()
    want = {}
    for name in set(names) - {None}:
        least, i = min((distance(name, other), i) for i, other in known if other is not None)
        want[name] = (i, least)
    assert {r.name: (r.known_id, r.distance) for r in found} == want and len(found) == len(want)


def test_no_known_names(spark):
    empty = spark.createDataFrame([], "known_id bigint, known_name string")
    assert nearest_names(spark.createDataFrame([("a",)], "name string"), empty).collect() == []
