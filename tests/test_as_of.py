import datetime as dt
import random

from ledgerloom.operators.as_of import as_of


def test_equals_a_search_through_all_dates(spark):
    rng = random.Random(1)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(60))
    key = lambda: rng.choice(["a", "a", "a", "b", None])
    dated = {(key(), day()): rng.choice([1, 2, None]) for _ in range(50)}
    asked = [(key(), rng.choice([day(), None]), i) for i in range(300)] + [("c", day(), 0)]
    rows = as_of(spark.createDataFrame(asked, "name string, day date, rate int"),
                 spark.createDataFrame([(*k, v) for k, v in dated.items()], "name string, since date, rate int"),
                 ["name"], "day", "since").collect()
    want = set()
    for name, at, _ in asked:
        before = [since for other, since in dated if other == name and at and since <= at]
        if name and before:
            want.add((name, at, max(before), dated[name, max(before)]))
    assert set(map(tuple, rows)) == want and len(rows) == len(want)
