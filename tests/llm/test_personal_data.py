import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm.boosted_trees import fit_trees, fit_trees_on_rows, log_odds, log_odds_sql
from ledgerloom.llm.personal_data import KINDS, fit_proposal_model, redacted, with_personal_data

# All addresses and numbers are made up for the test.
RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(t - 9 * (t > 9) for t in twice) % 10 == 0


def by_rules(text, kind):
    out = []
    for m in re.finditer(RULES[kind], text or ""):
        digits = re.sub("[^0-9]", "", m[0])
        if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
            out.append((m.start(), m.end()))
    return out


def test_rules_equal_plain_patterns(spark):
    rng = random.Random(5)
    parts = ["1", "23", "456", "0", "255", "256", ".", " ", "-", "+", "(", ")", "@", "a", "b.c", "_", "x@y.z", "é", "\n",
             "4716 1234 5678 901", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    texts += [None, "", "1" * 30_000, "a" * 30_000, "1 " * 20_000, "a.b@c.d " * 500, "+1 (743) 555-0100."]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "i int, text string, personal_data int")
    found = with_personal_data(df, None)
    for row in found.select("text", "personal_data", redacted(F.col("text"), F.col("personal_data")).alias("clean")).collect():
        for kind in KINDS:
            assert [tuple(s) for s in row.personal_data[kind].rules] == by_rules(row.text, kind)
    assert row.clean == "[PHONE]."
    assert with_personal_data(df.limit(0), None).count() == 0


def test_model_adds_numbers_that_no_rule_finds(spark):
    rng = random.Random(6)
    number = lambda: f"({rng.randint(200, 999)}) 555-0{rng.randint(100, 199)}"
    texts = [f"call +1 {number()} or {rng.randint(10**15, 10**16 - 1)} at 10.2.3.{rng.randint(100, 255)}" for _ in range(400)]
    model = fit_proposal_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = spark.createDataFrame([("call (212) 555-0123 now",), ("host 10.20.30.140 is up",)], "text string")
    rows = with_personal_data(asked, model).select("personal_data.phone").collect()
    assert [[tuple(s) for s in r.phone.all] for r in rows] == [[(5, 19)], []]
    assert [r.phone.rules for r in rows] == [[], []]
    assert fit_proposal_model(asked) is None


def test_model_learns_kinds_that_are_rare_among_numbers(spark):
    # One text in a thousand has a phone number, all others have a number of an order.
    texts = spark.range(40_000).select(F.when(
        F.col("id") % 1000 == 0, F.format_string("call +1 (%d) 555-0%d now", F.expr("id div 1000 + 200"), F.expr("id div 1000 + 100")))
        .otherwise(F.format_string("order %d came", F.col("id") * 7919 + 10_000_000)).alias("text"))
    model = fit_proposal_model(texts)
    asked = spark.createDataFrame([("call (212) 555-0123 now",), ("order 23456789 came",)], "text string")
    rows = with_personal_data(asked, model).select("personal_data.phone").collect()
    assert [[tuple(s) for s in r.phone.all] for r in rows] == [[(5, 19)], []]


def texts_with_unsigned_numbers(spark):
    """Orders, and 480 numbers written like phone numbers. One in twelve of these has no plus sign, so by the rules
    it is none."""
    orders = spark.range(120_000).select(F.format_string("order %d came", F.col("id") * 7919 + 10_000_000).alias("text"))
    return orders.union(spark.range(480).select(F.format_string(
        "call %s(%d) 555-0%d now", F.when(F.col("id") % 12 == 5, "").otherwise("+1 "), F.col("id") + 200,
        F.col("id") % 100 + 100)))


def test_thresholds_count_every_number(spark):
    model = fit_proposal_model(texts_with_unsigned_numbers(spark))
    asked = spark.createDataFrame([("call (212) 555-0123 now",)], "text string")
    assert with_personal_data(asked, model).select("personal_data.phone.all").first()[0] == []


def test_trees_on_rows_heed_weights(spark):
    rows = [([float(a), float(b)], float(a > 4), 1.0) for a in range(9) for b in range(9)]
    rows += [([float(a), 0.0], 1.0, 1000.0) for a in range(9)]
    trees = fit_trees_on_rows(spark.createDataFrame(rows, "x array<double>, y double, w double"), "x", "y", "w", trees=10)
    odds = log_odds(trees, np.array([[8.0, 5.0], [1.0, 5.0], [1.0, 0.0]]))
    assert (odds > 0).tolist() == [True, False, True]


def test_trees_on_rows_can_cut_at_the_rarest_value(spark):
    # Each of eight features is set in a single row, and only these rows are positive.
    rare = [([float(i == j) for j in range(8)], 1.0, 5000.0) for i in range(8)]
    rows = spark.createDataFrame(rare, "x array<double>, y double, w double").union(
        spark.range(40_000).select(F.array_repeat(F.lit(0.0), 8), F.lit(0.0), F.lit(1.0)))
    odds = log_odds(fit_trees_on_rows(rows, "x", "y", "w", trees=12), np.array([*[r[0] for r in rare], [0.0] * 8]))
    assert (odds > 0).tolist() == [True] * 8 + [False]


def test_trees_as_sql_equal_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 9, (400, 3)).astype(float)
    trees = fit_trees(x, ((x[:, 0] > 4) ^ (x[:, 1] > 2)).astype(float), trees=15)
    odds = log_odds(trees, x)
    assert ((odds > 0) == ((x[:, 0] > 4) ^ (x[:, 1] > 2))).mean() > 0.97
    df = spark.createDataFrame(x.tolist(), "a double, b double, c double")
    found = df.select(log_odds_sql(trees, lambda j: F.col("abc"[j]))).toPandas().iloc[:, 0]
    assert np.allclose(found, odds)
