"""Overbooked people, against a count day by day."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from ledgerloom.plans.staffing import overbooked_staff

HOURS = "workbook_id string, staff string, hours decimal(12,4)"
MODS = "workbook_id string, start_date date, end_date date"


def day_by_day(hours, mods, limit):
    totals, load, booking = defaultdict(Decimal), defaultdict(Decimal), defaultdict(set)
    for mod, staff, n in hours:
        if staff is not None and n is not None:
            totals[mod, staff] += n
    for (mod, staff), total in totals.items():
        if mod in mods and total:
            start, end = mods[mod]
            days = max((end - start).days, 0) + 1
            for i in range(days):
                day = start + dt.timedelta(i)
                load[staff, day] += (total / days).quantize(Decimal("1.000000"), ROUND_HALF_UP)
                booking[staff, day].add(mod)
    runs = []
    for staff, day in sorted(k for k, v in load.items() if v > limit):
        if not runs or runs[-1][0] != staff or (day - runs[-1][1][-1]).days != 1:
            runs.append((staff, []))
        runs[-1][1].append(day)
    return [(staff, days[0], days[-1], max(load[staff, d] for d in days), sum(load[staff, d] - limit for d in days),
             len(set().union(*(booking[staff, d] for d in days)))) for staff, days in runs]


def test_equals_a_count_day_by_day(spark):
    rng = random.Random(2)
    start = dt.date(2020, 2, 20)
    mods = {f"m{i}": (start + dt.timedelta(rng.randrange(40)), start + dt.timedelta(rng.randrange(60))) for i in range(25)}
    hours = [(f"m{rng.randrange(28)}", rng.choice(["Ann", "ann", "Bo ", None]), rng.choice([None, Decimal(0), Decimal(
        rng.randrange(1, 900)) / 8])) for _ in range(120)]
    found = overbooked_staff(spark.createDataFrame(hours, HOURS),
                             spark.createDataFrame([(m, *period) for m, period in mods.items()], MODS))
    want = day_by_day(hours, mods, 8)
    assert len(want) > 5 and sorted(map(tuple, found.collect())) == want


def test_mods_that_follow_each_other_make_one_run(spark):
    day = lambda n: dt.date(2021, 1, n)
    mods = [("a", day(1), day(2)), ("b", day(3), day(3)), ("c", day(5), day(4)), ("d", day(7), day(7))]
    hours = [("a", "Ann", Decimal(18)), ("b", "Ann", Decimal(10)), ("c", "Ann", Decimal(9)), ("d", "Ann", Decimal(8))]
    found = overbooked_staff(spark.createDataFrame(hours, HOURS), spark.createDataFrame(mods, MODS))
    assert sorted(map(tuple, found.collect())) == [
        ("Ann", day(1), day(3), Decimal(10), Decimal(4), 2), ("Ann", day(5), day(5), Decimal(9), Decimal(1), 1)]
