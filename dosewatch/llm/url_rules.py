"""Allowing and blocking web pages by their address.

Curated rules come first: a rule names a host, which stands for its subdomains
too, and the start of a path; the longest fitting rule decides.  Addresses that
no rule fits are judged by association: FP-growth mines which combinations of
address tokens go with ``allow`` or ``block`` among the addresses that the
rules do judge, and the surest combination found in an address decides.  Tokens
that always occur together count as one, since each set of them would make a
combination of its own.  An
inverted index from token to combinations, held in the query's expressions,
finds them without a join.  What nothing speaks against is allowed.

A null address, or one without ``://``, has an empty host and path.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: A combination counts if it and its verdict are in so large a share of the
#: judged addresses, and its verdict holds for so large a share of its matches.
SUPPORT, CONFIDENCE = 0.01, 0.8


@dataclass(frozen=True)
class UrlRule:
    """Host and start of the path as one string, such as ``example.org/news/``."""

    verdict: str
    address: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.address.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of an address."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def url_tokens(host: Column, path: Column) -> Column:
    """The labels of the host and the parts of the path, each once."""
    return F.array_distinct(F.filter(
        F.concat(F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t)),
                 F.transform(F.split(F.lower(path), r"[/._-]"), lambda t: F.concat(F.lit("path:"), t))),
        lambda t: ~t.isin("host:", "path:")))


def frequent_tokens(judged: DataFrame) -> tuple[int, list[Row]]:
    """How many rows (``tokens``, ``verdict``) there are, and the ``token``s frequent
    enough for a rule, with their ``rows``, how many are ``blocked``, and a ``print``
    that is equal for tokens of the same rows.

    A share of the rows bounds the number of such tokens, so they fit on the driver."""
    total = judged.count()
    code = F.xxhash64("tokens")
    parts = [F.sum(F.shiftrightunsigned("code", shift).bitwiseAND(F.lit((1 << 21) - 1))) for shift in (0, 21, 42)]
    found = (
        judged.select(F.explode(F.array_distinct("tokens")).alias("token"), "verdict", code.alias("code"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("verdict") == BLOCK).alias("blocked"), F.array(*parts).alias("print"))
        .where(F.col("rows") >= SUPPORT * total)
    )
    return total, found.orderBy("token").collect()


def tokens_alike(tokens: list[Row]) -> dict[str, str]:
    """For frequent tokens that are always in the same rows, the one that stands for all."""
    first: dict[tuple, str] = {}
    alike = {}
    for r in tokens:
        chosen = first.setdefault((r.rows, r.blocked, *r.print), r.token)
        if chosen != r.token:
            alike[r.token] = chosen
    return alike


def learn_combinations(judged: DataFrame, frequent: tuple[int, list[Row]] | None = None) -> list[tuple[frozenset, str]]:
    """Token combinations with their verdicts, the surest first, from rows with
    ``tokens`` and ``verdict``, and their ``frequent`` tokens if these are known.

    A token whose rows all have one verdict decides alone.  No combination with it can
    be surer, so only the other tokens are mined for combinations."""
    total, tokens = frequent or frequent_tokens(judged)
    certain = [r for r in tokens if r.blocked in (0, r.rows)]
    found = [(1.0, r.rows / total, [r.token], BLOCK if r.blocked else ALLOW) for r in certain]
    open_ = [r.token for r in tokens if r.blocked not in (0, r.rows)]
    if open_:
        baskets = judged.select(F.concat(F.array_intersect("tokens", F.array(*map(F.lit, open_))), F.array("verdict")).alias("items"))
        rules = FPGrowth(minSupport=SUPPORT, minConfidence=CONFIDENCE).fit(baskets).associationRules
        found += [(r.confidence, r.support, sorted(r.antecedent), r.consequent[0]) for r in
                  rules.where(F.col("consequent")[0].isin(ALLOW, BLOCK)).collect()]
    kept: list[tuple[frozenset, str]] = []
    for _, _, antecedent, verdict in sorted(found, key=lambda r: (-r[0], -r[1], len(r[2]), r[2])):
        if not any(surer <= set(antecedent) for surer, _ in kept):  # a surer part of it decides already
            kept.append((frozenset(antecedent), verdict))
    return kept


def combination_verdict(tokens: Column, combinations: list[tuple[frozenset, str]]) -> Column:
    """The verdict of the first combination that lies within ``tokens``, else null."""
    if not combinations:
        return F.lit(None).cast("string")
    postings: dict[str, list[int]] = {}
    for number, (wanted, _) in enumerate(combinations, 1):
        for token in wanted:
            postings.setdefault(token, []).append(number)
    index = F.create_map(*[x for t, numbers in sorted(postings.items())
                           for x in (F.lit(t), F.array(*map(F.lit, numbers)))])
    sizes = F.array(*[F.lit(len(wanted)) for wanted, _ in combinations])
    verdicts = F.array(*[F.lit(v) for _, v in combinations])
    hits = F.flatten(F.filter(F.transform(tokens, lambda t: F.try_element_at(index, t)), lambda x: x.isNotNull()))
    full = F.filter(F.array_distinct(hits), lambda n: F.size(F.filter(hits, lambda h: h == n)) == F.element_at(sizes, n))
    return F.try_element_at(verdicts, F.array_min(full))


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (null if none fits)
    and ``verdict`` for every row of ``pages``."""
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.address), r.address)):  # later ones go before earlier ones
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, r.address).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    ruled = parts.withColumns({"rule": rule, "verdict": verdict, "tokens": url_tokens(F.col("host"), F.col("path"))})
    total, tokens = frequent_tokens(ruled.where("verdict is not null"))
    alike = tokens_alike(tokens)
    if alike:
        chosen = F.create_map(*[F.lit(t) for pair in alike.items() for t in pair])
        ruled = ruled.withColumn("tokens", F.array_distinct(
            F.transform("tokens", lambda t: F.coalesce(F.try_element_at(chosen, t), t))))
    combinations = learn_combinations(ruled.where("verdict is not null"), (total, [r for r in tokens if r.token not in alike]))
    return ruled.select("page_id", "host", "path", "rule", F.coalesce(
        "verdict", combination_verdict(F.col("tokens"), combinations), F.lit(ALLOW)).alias("verdict"))
