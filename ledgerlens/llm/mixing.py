"""Mixing a corpus to target weights by soft membership.

A classifier learnt from a labelled table gives every document its probability of each domain.  Projected gradient
steps then find a non-negative rate per document such that the expected tokens of each domain, rate times tokens
times probability, meet the targets or come as near as possible (in least squares).  A rate
of 1.3 uses a document once and in three of ten cases twice.

A domain with next to no text can't be mixed in: it gets no target, and a warning says so.

Everything runs in Spark's own operators and MLlib.  Null and empty texts have no tokens and keep rate 1;
with fewer than two labelled domains every document counts to the first one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

log = logging.getLogger("ledgerlens")

#: Share of the mixed tokens per domain.  The first one with text sets the size: it is used ``EPOCHS`` times.
TARGETS = {"good": 0.90, "poor": 0.08, "toxic": 0.02}
EPOCHS = 1.1
#: For text that has passed the quality rules: they leave next to no poor text to mix in.
TARGETS_OF_GOOD_TEXT = {name: weight for name, weight in TARGETS.items() if name != "poor"}
#: A domain with a smaller share of all tokens counts as having none.
LEAST_SHARE = 1e-3
LABELLED_ROWS = 20_000
FEATURES = 1 << 12


def domain_of_labels() -> Column:
    """Name a label row's domain; rows with a missing label have none."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")


def words(text: str = "text") -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), lambda w: w != "")


def learn_domains(docs: DataFrame, labels: DataFrame, domains: list[str], labelled_rows: int = LABELLED_ROWS
                  ) -> Callable[[DataFrame], DataFrame]:
    """Learn from about ``labelled_rows`` labelled documents, picked by hash; returns what adds ``_tokens, _member``.

    ``_member`` has the probability of each of ``domains`` in their order.  Documents labelled otherwise teach nothing.
    """
    named = labels.select("doc_id", domain_of_labels().alias("domain")).where(F.col("domain").isin(domains))
    share = min(1.0, labelled_rows / max(1, named.count()))
    picked = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000))
    place = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    stages = [HashingTF(numFeatures=FEATURES, binary=True, inputCol="_words", outputCol="_counts"),
              Normalizer(inputCol="_counts", outputCol="_features")]
    sample = docs.select("doc_id", "text").join(picked, "doc_id").select(words().alias("_words"), place.cast("double").alias("_label"))
    for stage in stages:
        sample = stage.transform(sample)
    sample = stored(sample.select("_features", "_label"), "mixing-sample")
    if sample.select("_label").distinct().count() > 1:
        model = PipelineModel([*stages, LogisticRegression(
            featuresCol="_features", labelCol="_label", probabilityCol="_chance", family="multinomial",
            regParam=1e-4, maxIter=60).fit(sample)])
        found = model.stages[-1].numClasses
        member = F.concat(vector_to_array("_chance"), F.array_repeat(F.lit(0.0), len(domains) - found))
    else:
        model, member = None, F.array(*[F.lit(float(k == 0)) for k in range(len(domains))])

    def classify(table: DataFrame) -> DataFrame:
        worded = table.withColumn("_words", words())
        scored = model.transform(worded) if model else worded
        return scored.select(*[F.col(f"`{c}`") for c in table.columns], F.size("_words").cast("long").alias("_tokens"),
                             member.alias("_member"))

    return classify


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def rate(steps: list[list[float]]) -> Column:
    """A document's rate: from 1, each step takes off its domains' parts by its share in them, but never below 0."""
    def take(now: Column, step: Column) -> Column:
        return F.greatest(F.lit(0.0), now - sum((F.get("_member", F.lit(k)) * step[k] for k in range(len(steps[0]))), F.lit(0.0)))

    stepped = F.aggregate(F.array(*[F.array(*map(F.lit, step)) for step in steps]), F.lit(1.0), take) if steps else F.lit(1.0)
    return F.when(F.col("_tokens") > 0, stepped).otherwise(1.0)


def fit_rates(members: DataFrame, targets: dict[str, float], epochs: float = EPOCHS, tolerance: float = 1e-4) -> list[list[float]]:
    """Projected gradient steps from ``_tokens, _member`` that lead to the targets; :func:`rate` turns them into rates.

    The squared difference between the domains' tokens and their targets falls with every step.  A step is first scaled by
    how the domains overlap in the documents still in use, which needs few passes; where that leads no further, the plain
    gradient is followed.  The search ends when the targets are met or no step lowers the difference any more, which is
    the least-squares answer.  Only sums per domain leave the executors.
    """
    places = range(len(targets))

    def look(steps: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens used per domain, and the overlap of the domains in used documents."""
        table = members.select("_tokens", "_member", rate(steps).alias("_rate")).where("_rate > 0")
        tokens, now, member = F.col("_tokens"), F.col("_rate"), F.col("_member")
        sums = [*[tokens * now * member[k] for k in places], *[tokens * member[k] * member[j] for k in places for j in places]]
        found = np.array([x or 0.0 for x in table.agg(*map(F.sum, sums)).first()])
        return found[:len(places)], found[len(places):].reshape(len(places), -1)

    steps, weights = [], np.array(list(targets.values()))
    used, overlap = look(steps)
    present = used > LEAST_SHARE * used.sum()
    if not present.any():
        return steps  # no text at all
    if not present.all():
        log.warning("mixing: no target for domains with next to no text: %s", [n for n, has in zip(targets, present, strict=True) if not has])
    first = int(present.argmax())
    wanted, largest = epochs * used[first] / weights[first] * weights, np.linalg.eigvalsh(overlap).max()
    ridge = 1e-9 * largest

    def off(tokens: np.ndarray) -> np.ndarray:
        return np.where(present, tokens - wanted, 0.0)

    while np.abs(error := off(used)).max() > tolerance * wanted.sum():
        scaled = np.linalg.solve(overlap + ridge * np.eye(len(targets)), error)
        for step in (scaled, scaled / 4, scaled / 16, error / largest):
            tried = [*steps, np.where(present, step, 0.0).tolist()]
            found = look(tried)
            if np.sum(off(found[0]) ** 2) < (1 - 1e-4) * np.sum(error ** 2):
                break
        else:
            break  # the least difference
        steps, (used, overlap) = tried, found
    if np.abs(off(used)).max() > 10 * tolerance * wanted.sum():
        log.warning("mixing: no rates meet the targets; tokens wanted and reached: %s", {
            name: (round(a), round(b)) for name, a, b in zip(targets, wanted, used, strict=True)})
    return steps


def chance() -> Column:
    """A document's own draw from 0 to 1."""
    return F.pmod(F.xxhash64(F.lit("copies"), "doc_id", "text"), F.lit(1_000_003)) / 1_000_003


def copies(rate_: Column, draw: Column) -> Column:
    """How often a document is used: the rate's whole part, and once more as often as its fraction says."""
    return once(rate_, lambda r: (F.floor(r) + F.when(draw < r - F.floor(r), 1).otherwise(0)).cast("int"))


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Every document's tokens, domain probabilities, rate and number of uses."""
    targets = targets or TARGETS
    classify = learn_domains(docs, labels, list(targets))
    members = stored(classify(docs.select("doc_id", "source", "text")).select(
        "doc_id", "source", "_tokens", "_member", chance().alias("_chance")), "mixing-members")
    rated = members.withColumn("rate", rate(fit_rates(members, targets)))
    return rated.select("doc_id", "source", F.col("_tokens").alias("tokens"),
                        *[F.col("_member")[k].alias(f"p_{name}") for k, name in enumerate(targets)],
                        "rate", copies(F.col("rate"), F.col("_chance")).alias("uses"))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """The documents, all columns, each as often as its rate says."""
    targets = targets or TARGETS
    classify = learn_domains(docs, labels, list(targets))
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")  # no name can clash with the ones here
    members = stored(classify(docs.select("doc_id", "text", record)).select("_tokens", "_member", chance().alias("_chance"), "record"),
                     "mixing-members")  # so that no text is classified twice
    uses = copies(rate(fit_rates(members, targets)), F.col("_chance"))
    return members.select("record", F.explode(F.array_repeat(F.lit(1), uses))).select("record.*")
