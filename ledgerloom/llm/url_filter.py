"""Judges web addresses by rules for sites and by a weighted vocabulary.

An Aho-Corasick automaton finds all listed terms of an address in one pass. A term counts
only where it stands alone, between characters that are neither letters nor digits. One
strict term, or two different soft terms, block an address that no rule decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "viagra", "cialis", "phishing", "warez",
                "camgirls", "escorts", "sportsbook", "malware")
SOFT_TERMS = ("adult", "bet", "betting", "bonus", "cams", "cash", "casino", "cheap", "crack",
              "dating", "farm", "free", "gambling", "jackpot", "keygen", "loan", "loans",
              "lottery", "nude", "pharmacy", "pill", "pills", "poker", "prize", "replica",
              "roulette", "sex", "sexy", "slots", "spam", "torrent", "win", "winner")
SOFT_HITS = 2


class SiteRule(NamedTuple):
    """Blocks or allows a host with its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case; empty for null and for addresses without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null where none fits. Of two
    equally long ones that fit, the first listed wins."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        here = (F.concat(F.lit("."), host).endswith("." + rule.host) & path.startswith(rule.path))
        fitting = F.when(here, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                        F.lit(rule.verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def term_hits(text: str, terms: ahocorasick.Automaton) -> tuple[int, int]:
    """How many strict terms and how many different soft terms stand alone in ``text``."""
    strict, soft = 0, set()
    for last, (term, is_strict) in terms.iter(text):
        first = last - len(term) + 1
        if not (first and text[first - 1].isalnum()) and not text[last + 1:last + 2].isalnum():
            if is_strict:
                strict += 1
            else:
                soft.add(term)
    return strict, len(soft)


def vocabulary_hits(url: Column, strict: Sequence[str] = STRICT_TERMS,
                    soft: Sequence[str] = SOFT_TERMS) -> Column:
    """A struct with the number of ``strict`` hits and of different ``soft`` terms in the
    whole address, upper and lower case alike. A null or empty address has none."""

    @F.pandas_udf("struct<strict:bigint,soft:bigint>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = ahocorasick.Automaton()
        for term in soft:
            terms.add_word(term, (term, False))
        for term in strict:
            terms.add_word(term, (term, True))
        terms.make_automaton()
        for urls in batches:
            yield pd.DataFrame([term_hits((u or "").lower(), terms) if terms else (0, 0)
                                for u in urls], columns=["strict", "soft"])

    return count(url)


def vocabulary_verdict(hits: Column, soft_hits: int = SOFT_HITS) -> Column:
    """``block`` for one strict or ``soft_hits`` different soft terms, else ``allow``."""
    return F.when((hits["strict"] > 0) | (hits["soft"] >= soft_hits), "block").otherwise("allow")
