"""Finds personal data in whole texts with SQL functions only.

Plain rules find addresses and numbers in their usual form. Beside them, a wide generator
proposes every run of digits as a phone number and as a card number, so proposals overlap.
Boosted trees judge the proposals by their format and context, and a threshold for each
kind, calibrated on held-out proposals, selects those that join the spans of the rules.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.boosted_trees import Tree, fit_trees_on_rows, log_odds_sql
from ledgerloom.plans.materialize import materialize

KINDS = ("email", "ip", "card", "phone")

# Each pattern begins only where a longest run can begin and never gives back what it took,
# so long runs of letters or digits take linear time and no recursion.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?=[0-9](?:[ -]?[0-9]){15})[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Seven digits or more with up to two signs between them, perhaps after a bracket.
PROPOSALS = r"(?=\(?[0-9](?:[ ().-]{0,2}[0-9]){6})\(?[0-9]++(?:[ ().-]{1,2}+[0-9]++)*+"

PROPOSED_KINDS = ("card", "phone")
PHONE_WORDS = r"(?i)(tel|phone|call|fax|mobile|cell|ruf|handy|móvil|appel)[^0-9]{0,12}$"
CARD_WORDS = r"(?i)(card|visa|master|amex|karte|carte|tarjeta|credit)[^0-9]{0,12}$"
OTHER_WORDS = r"(?i)(order|ref|isbn|issn|token|key|id|no|nr|version|v)[^0-9A-Za-z]{0,4}$"

# What the proposals of each label weigh together in the trees.
LABEL_WEIGHTS = {"card": 0.25, "phone": 0.25, "other": 0.5}
# The share of selected held-out proposals that must be personal data.
PRECISION = 0.99
# Thresholds are multiples of one part in so many of the log-odds.
ODDS_STEPS = 100

# Numbers from here on are one to the trees. Phone and card numbers are shorter, signs between digits included.
LARGEST_FEATURE = 64

_FOUND = "array<struct<value:string,start:int,before:string,after:string>>"


class ProposalModel(NamedTuple):
    """Trees over ``proposal_features``, and the log-odds from which each kind is selected."""

    trees: list[Tree]
    thresholds: dict[str, float]


def occurrences(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches as (value, start, before, after): ``start`` counts
    characters from 0; ``before`` and ``after`` hold up to 24 characters around the match.

    Lengths of the text between the matches give their places.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast(_FOUND)

    def add(done: Column, i: Column) -> Column:
        value, gap = F.get(done["values"], i), F.get(done["gaps"], i)
        start = done["at"] + F.length(gap)
        one = F.struct(value.alias("value"), start.alias("start"), F.right(gap, F.lit(24)).alias("before"),
                       F.left(F.get(done["gaps"], i + 1), F.lit(24)).alias("after"))
        return F.struct((start + F.length(value)).alias("at"), done["values"].alias("values"),
                        done["gaps"].alias("gaps"), F.concat(done["found"], F.array(one)).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), values.alias("values"), gaps.alias("gaps"), none.alias("found"))
    walked = F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), begin, add, lambda done: done["found"])
    return F.when(text.rlike(pattern), walked).otherwise(none)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def worth(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return twice - F.when(twice > 9, 9).otherwise(0)

    each = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), worth)
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a kind's pattern is such an address or number."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "")
                        .rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        digits = digits_of(value)
        return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits_of(value)).between(8, 15)
    return F.lit(True)


def proposal_features(found: Column, kind: str) -> Column:
    """Format and context of a run of digits that is proposed as ``kind``. A plus sign before it
    is no feature, so that numbers without one can be told, too."""
    value, digits = found["value"], digits_of(found["value"])
    groups = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    lengths = F.transform(groups, F.length)
    flags = [F.lit(kind == "card"), passes_luhn(digits), value.contains("("), value.contains("."), value.contains("-"),
             value.contains(" "), found["before"].rlike(PHONE_WORDS), found["before"].rlike(CARD_WORDS),
             found["before"].rlike(OTHER_WORDS), found["before"].rlike(r"[\p{L}_]$"),
             found["after"].rlike(r"^[\p{L}_]"), found["before"].rlike(r"\($")]
    numbers = [F.length(digits), F.length(value), F.size(groups), F.array_max(lengths), F.array_min(lengths),
               F.get(lengths, F.lit(0)), F.element_at(lengths, -1)]
    return F.array(*[c.cast("double") for c in [*flags, *[F.least(n, F.lit(LARGEST_FEATURE)) for n in numbers]]])


def fit_proposal_model(documents: DataFrame, text: str = "text") -> ProposalModel | None:
    """Fits trees on the distinct proposals of all texts, labelled by the rules: a number after a
    plus sign is a phone number, with and without its country code; a number with 16 to 19
    digits and a valid check digit is a card. Half of the proposals fit the trees, the other half
    sets the thresholds.

    In the trees, cards and phone numbers weigh a quarter each, so a kind that is rare among other
    numbers is learnt as well. In the thresholds, every proposal counts once.
    There is no model if the texts hold too few numbers of either label, and no threshold for
    a kind with fewer than ten held-out ones or none that is told with ``PRECISION``.
    """
    value, before = F.col("value"), F.col("before")
    label = (F.when(before.rlike(r"\+$") & is_valid("phone", value), "phone")
             .when(is_valid("card", value), "card").otherwise("other"))
    proposals = (documents.select(F.explode(occurrences(F.col(text), PROPOSALS)).alias("found"))
                 .select("found.value", "found.before", "found.after").distinct())
    whole = F.struct("value", "before", "after")
    short = F.struct(F.regexp_replace("value", r"^[0-9]{1,3}[ .-](?=[(0-9])", "").alias("value"),
                     F.regexp_replace("before", r"\+$", "").alias("before"), "after")
    forms = F.when(F.col("label") == "phone", F.array(whole, short)).otherwise(F.array(whole))
    as_kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), proposal_features(F.col("form"), kind).alias("features"))
                         for kind in PROPOSED_KINDS])
    # Proposals of one format and context are alike to the trees, so their number is enough.
    fitted = F.pmod(F.xxhash64("value", "before", "after"), F.lit(2)) == 0
    alike = materialize(
        proposals.select("*", label.alias("label"), fitted.alias("fitted"))
        .select("label", "fitted", F.explode(forms).alias("form"))
        .select("label", "fitted", F.inline(as_kinds))
        .groupBy("label", "fitted", "kind", "features").agg(F.count("*").alias("n"))
        .withColumn("is_kind", (F.col("label") == F.col("kind")).cast("double")))
    numbers = {r["label"]: r["n"] for r in alike.filter("fitted").groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if min(sum(numbers.get(kind, 0) for kind in PROPOSED_KINDS) / len(PROPOSED_KINDS), sum(numbers.values()) / 2) < 20:
        return None
    weight = F.lit(0.0)
    for name, n in numbers.items():
        weight = F.when(F.col("label") == name, F.col("n") * (LABEL_WEIGHTS[name] / n)).otherwise(weight)
    trees = fit_trees_on_rows(alike.filter("fitted").withColumn("weight", weight), "features", "is_kind", "weight")

    odds = F.floor(log_odds_sql(trees, lambda j: F.get("features", F.lit(j))) * ODDS_STEPS)
    levels = (alike.filter(~F.col("fitted")).groupBy("kind", odds.alias("level"))
              .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("is_kind")).alias("true")).collect())
    thresholds = {}
    for kind in PROPOSED_KINDS:
        n = true = 0
        for r in sorted((r for r in levels if r["kind"] == kind and r["level"] >= 0), key=lambda r: -r["level"]):
            n, true = n + r["n"], true + r["true"]
            if true >= 10 and true >= PRECISION * n:
                thresholds[kind] = r["level"] / ODDS_STEPS
    return ProposalModel(trees, thresholds)


def _spans(found: Column) -> Column:
    return F.transform(found, lambda f: F.struct(
        f["start"].alias("start"), (f["start"] + F.length(f["value"])).alias("end")))


def with_personal_data(documents: DataFrame, model: ProposalModel | None, text: str = "text") -> DataFrame:
    """``documents`` with a column ``personal_data``: for each kind in ``KINDS`` a field with the
    arrays ``rules`` and ``all`` of spans (start, end; characters from 0, end exclusive), by
    rising start. ``all`` adds the proposals that the model selects and that touch no span
    of a rule.

    A null or empty text has no spans. An existing column of that name is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))

    def by_pattern(kind: str) -> Column:
        return _spans(F.filter(occurrences(content, PATTERNS[kind]), lambda f: is_valid(kind, f["value"])))

    rules = [by_pattern(kind).alias(kind) for kind in KINDS]
    selected = documents.withColumn("personal_data", F.struct(F.struct(*rules).alias("rules"), (
        occurrences(content, PROPOSALS) if model and model.thresholds else F.array().cast(_FOUND)).alias("proposed")))
    by_rule, proposed = F.col("personal_data.rules"), F.col("personal_data.proposed")
    taken = F.concat(*[by_rule[kind] for kind in KINDS])

    def chosen(kind: str) -> Column:
        if not model or kind not in model.thresholds:
            return by_rule[kind]

        def select(found: Column) -> Column:
            # Features are worked out once for a proposal, then read by every tree.
            odds = F.transform(F.array(proposal_features(found, kind)),
                               lambda f: log_odds_sql(model.trees, lambda j: F.get(f, F.lit(j))))
            end = found["start"] + F.length(found["value"])
            free = ~F.exists(taken, lambda s: (s["start"] < end) & (s["end"] > found["start"]))
            return free & (F.get(odds, F.lit(0)) >= model.thresholds[kind])

        return F.array_sort(F.concat(by_rule[kind], _spans(F.filter(proposed, select))))

    return selected.withColumn("personal_data", F.struct(*[
        F.struct(by_rule[kind].alias("rules"), chosen(kind).alias("all")).alias(kind) for kind in KINDS]))


def redacted(text: Column, found: Column) -> Column:
    """``text`` with every span of ``found`` (a ``personal_data`` column) replaced by its kind in
    brackets, such as ``[EMAIL]``. Of overlapping spans, the one that starts first gives the
    name, and all of them go. A text without spans, or null, stays as it is."""
    def named(kind: str) -> Column:
        return F.transform(found[kind]["all"], lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("name")))

    spans = F.array_sort(F.concat(*map(named, KINDS)))

    def replace(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(
            fresh, F.concat(done["parts"], F.array(between, s["name"]))).otherwise(done["parts"]).alias("parts"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(spans, begin, replace, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
