"""Document rates that bring the expected token totals of soft domains to target shares, with native functions only."""

from __future__ import annotations

import math
import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000
MARKERS = 64
# The part of a domain's markers that may be there by chance.
CHANCE = 0.05
LEAST_EVIDENCE = 5
# A marker's shares are drawn towards its share of all documents as if by so many documents that hold it.
DRAWN = 2
# A marker is at least so many times as frequent in one domain as over all.
LIFT = 3
# Stands for a text of which fewer than a third of the tokens differ.
REPEATS = " repeats"
MOST_STEPS = 50
MOST_HALVINGS = 10
# A step that lowers the squares by less than this part is halved.
LEAST_GAIN = 1e-3
TOLERANCE = 1e-4


def _tokens(text: Column) -> Column:
    """Lower-case words and runs of other visible characters."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0))


def _signs(tokens: Column) -> Column:
    """What a text shows of its domain: its different tokens, and whether they repeat a lot."""
    different = F.array_distinct(tokens)
    return F.when(3 * F.size(different) < F.size(tokens), F.array_append(different, F.lit(REPEATS))).otherwise(different)


class DomainModel:
    """Naive Bayes over marker tokens, as constants for column expressions."""

    def __init__(self, domains: list[str], sizes: np.ndarray, markers: dict[str, np.ndarray]):
        self.domains = domains
        self.prior = np.log((sizes + 1) / (sizes.sum() + len(sizes)))
        self.shares = {sign: self._shares(sizes, counts) for sign, counts in markers.items()}
        self.absent = sum((np.log1p(-share) for share in self.shares.values()), self.prior)

    def _shares(self, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The domains' shares of documents with a marker; the fewer hold it, the nearer they are to its overall share."""
        n, prior = counts.sum(), np.exp(self.prior)
        return np.minimum(n / sizes.sum() * (counts + DRAWN * prior) / ((n + DRAWN) * prior), 1 - 0.5 / (sizes + 1))

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Per input row its id, ``tokens`` (words and runs of symbols) and ``posteriors``, one per domain.

        Null and empty texts have no tokens and count as texts without markers. Every row is
        returned, repeated ones too.
        """
        def constant(values: np.ndarray) -> Column:
            return F.array(*[F.lit(float(x)) for x in values])

        signs = F.array(*[F.lit(sign) for sign in self.shares]).cast("array<string>")
        logs = constant(self.prior)
        if self.shares:
            table = F.create_map(*[x for sign, share in self.shares.items() for x in (F.lit(sign), constant(np.log(share)))])
            held = F.aggregate("seen", logs, lambda total, sign: F.zip_with(total, table[sign], lambda a, b: a + b))
            logs = F.when(F.size("seen") > 0, held).otherwise(constant(self.absent))
        odds = F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
        total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
        return (docs.select(F.col(id_col).alias("id"), _tokens(F.col(text_col)).alias("tokens"))
                .select("id", F.size("tokens").cast("long").alias("tokens"),
                        F.array_intersect(_signs(F.col("tokens")), signs).alias("seen"))
                .select("id", "tokens", logs.alias("logs")).select("id", "tokens", odds.alias("odds"))
                .select(F.col("id").alias(id_col), "tokens", F.transform("odds", lambda x: x / total).alias("posteriors")))


def _evidence(held: Column, n: Column, share: float) -> Column:
    """How clearly a domain with ``share`` of the documents stands out with ``held`` of the ``n`` that have a sign.

    The chance of so many or more is at most exp(-evidence). Without the least lift it is 0.
    """
    def part(count: Column, share: float) -> Column:
        return F.when(count > 0, count * F.log(count / (n * share))).otherwise(0.0)

    return F.when(held >= LIFT * share * n, part(held, share) + part(n - held, 1 - share)).otherwise(0.0)


def learn_domains(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  domain_col: str = "domain") -> DomainModel:
    """Learn to tell domains apart from at most ``TRAINING_ROWS`` labelled documents, picked by a hash of the id.

    The model looks for the ``MARKERS`` tokens that tell most, among those that chance doesn't explain. A text
    is judged by those it holds, or by the absence of all. Null ids and domains are passed over; without any label ``ValueError`` is raised.
    """
    known = (labelled.where(F.col(domain_col).isNotNull() & F.col(id_col).isNotNull()).dropDuplicates([id_col])
             .select(id_col, F.col(domain_col).cast("string").alias("domain")))
    domains = [r[0] for r in known.select("domain").distinct().orderBy("domain").collect()]
    if not domains:
        raise ValueError("no labelled document")
    sample = F.broadcast(known.orderBy(F.xxhash64(id_col), id_col).limit(TRAINING_ROWS))
    found = {r[0]: r[1] for r in docs.select(id_col).join(sample, id_col).groupBy("domain").count().collect()}
    sizes = np.array([found.get(domain, 0) for domain in domains], float)
    signs = (docs.select(id_col, text_col).join(sample, id_col).select("domain", _tokens(F.col(text_col)).alias("tokens"))
             .select("domain", F.explode(_signs(F.col("tokens"))).alias("sign")))
    counts = [F.count(F.when(F.col("domain") == domain, 1)).alias(f"n{i}") for i, domain in enumerate(domains)]
    evidence = [_evidence(F.col(f"n{i}"), F.col("n"), float(size / sizes.sum())) for i, size in enumerate(sizes) if 0 < size < sizes.sum()]
    # Signs with some evidence are returned by name, all others as one count.
    evident = F.when(F.col("evidence") >= LEAST_EVIDENCE, F.col("sign")).alias("sign")
    rows = (signs.groupBy("sign").agg(F.count("*").alias("n"), *counts)
            .withColumn("evidence", F.greatest(*evidence, F.lit(0.0), F.lit(0.0)))
            .groupBy(evident).agg(F.count(F.when(F.col("n") > 1, 1)).alias("repeated"), F.max("evidence").alias("evidence"),
                                  *[F.sum(f"n{i}") for i in range(len(domains))]).collect())
    repeated = sum(row["repeated"] for row in rows)
    found = sorted((row for row in rows if row["sign"] is not None), key=lambda row: (-row["evidence"], row["sign"]))[:MARKERS]
    # Chance alone sets about repeated * exp(-evidence) signs apart so clearly.
    certain = [k for k, row in enumerate(found, 1) if repeated * math.exp(-row["evidence"]) <= CHANCE * k]
    markers = found[:max(certain, default=0)]
    return DomainModel(domains, sizes, {row["sign"]: np.array(row[3:], float) for row in markers})


def _least_pull(miss: np.ndarray, reach: np.ndarray, signed: bool) -> np.ndarray:
    """How hard to pull at each domain to undo ``miss``, if a unit of pull moves the totals by ``reach``.

    Unless ``signed``, domains are only pulled down. Found by Gauss-Seidel steps on a few numbers.
    """
    pull = np.zeros(len(miss))
    for _ in range(1000):
        for k in range(len(miss)):
            pull[k] += (miss[k] - reach[k] @ pull) / reach[k, k]
            if not signed:
                pull[k] = max(0.0, pull[k])
    return pull


def fit_rates(posteriors: DataFrame, targets: list[float], total: float | None = None) -> tuple[Column, list[float]]:
    """A column with each document's nonnegative rate, and the shares reached.

    The domain with the largest target is the base of the mix. Documents that most likely belong to it
    keep rate 1, and the other domains are held down to their targets; one that is too scarce for its
    target stays below it, since no document repeats. With ``total``, the wanted number of tokens, every
    domain is brought to its target instead, and documents may repeat. Targets are scaled to sum to 1.
    Shares that can't be reached are warned of.

    The rates minimise the squares by which the domains miss their targets, by projected gradient steps that
    start from rate 1. A step lowers each document's rate by its posteriors times one number per domain and
    projects it back to the range allowed. These numbers are the gradient, scaled by how far the rates that can
    still fall move each domain. Every step is one distributed sum over ``posteriors``; only a few numbers per
    domain and pair of domains return.
    """
    n = len(targets)
    share = np.array(targets, float) / sum(targets)
    p = [F.col("posteriors")[k] for k in range(n)]
    base = int(share.argmax())
    limited = [k for k in range(n) if total is not None or k != base]
    excess = [p[k] - float(share[k]) if total is None else p[k] for k in limited]
    kept = p[base] >= F.greatest(*p, F.lit(0.0)) if total is None else F.lit(False)

    def step_from(rate: Column, pull: np.ndarray) -> Column:
        lowered = F.greatest(F.lit(0.0), rate - sum((x * float(by) for x, by in zip(excess, pull, strict=True)), F.lit(0.0)))
        return lowered if total is not None else F.when(kept, 1.0).otherwise(F.least(F.lit(1.0), lowered))

    def measure(rate: Column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By how many tokens the limited domains miss their targets, how far rates move them, and all domains' totals."""
        tokens = F.col("tokens").cast("double")
        free = F.when(~kept & (F.col("rate") > 0), tokens).otherwise(0.0)
        sums = np.array([x or 0.0 for x in posteriors.select("posteriors", "tokens", rate.alias("rate")).agg(
            *[F.sum(tokens * F.col("rate") * x) for x in p], *[F.sum(free * x * y) for x in excess for y in excess]).first()])
        reached = sums[:n]
        miss = (reached - share * (reached.sum() if total is None else total))[limited]
        return np.maximum(miss, 0.0) if total is None else miss, sums[n:].reshape(len(limited), -1), reached

    rate = F.lit(1.0)
    miss, reach, reached = measure(rate)
    size = reached.sum()
    if not size:
        return rate, [0.0] * n
    for _ in range(MOST_STEPS):
        if np.abs(miss).max(initial=0.0) <= TOLERANCE * reached.sum():
            break
        pull = _least_pull(miss, reach + 1e-6 * size * np.eye(len(limited)), total is not None)
        for _ in range(MOST_HALVINGS):
            tried = step_from(rate, pull)
            found = measure(tried)
            if np.square(found[0]).sum() < (1 - LEAST_GAIN) * np.square(miss).sum():
                break
            pull = pull / 2
        else:
            break
        rate, (miss, reach, reached) = tried, found
    shares = (reached / max(reached.sum(), math.ulp(0))).tolist()
    if np.abs(miss).max(initial=0.0) > TOLERANCE * reached.sum():
        warnings.warn(f"no rates were found that reach the shares {share.tolist()}; the mix has {shares}", stacklevel=2)
    return rate, shares
