"""Calibrate rule cutoffs on a labelled holdout under a false rejection bound, and apply them.

Each rule has a fixed grid of cutoff levels from lenient to strict. Within a stratum, all rules are
tightened together for as long as an exact binomial test on the good holdout documents shows that
the false rejection rate is within the bound. Fixed-sequence testing controls for multiple
comparisons across levels, and a Bonferroni correction does so across strata. Cutoffs more lenient
than the last accepted level can only reject fewer documents, so each rule can then independently
use the accepted level that best separates good documents from bad ones.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_min,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    size,
    when,
)

from tallyhouse.llm.expressions import constant
from tallyhouse.llm.quality.measures import with_quality_measures
from tallyhouse.llm.rows import document_key, pack_rows, unpack_rows
from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import materialize

NUM_CUTOFF_LEVELS = 24


@dataclass(frozen=True)
class Rule:
    """Rejects a document when `value`, a SQL expression over its measures, violates the cutoff.

    The cutoff lies between `lenient` and `strict`, which must be positive. It is an upper bound if
    `lenient` > `strict` and a lower bound otherwise. A null value never violates a rule.
    """

    name: str
    value: str
    lenient: float
    strict: float

    def cutoff(self, level: int) -> float:
        return self.lenient * (self.strict / self.lenient) ** (
            level / (NUM_CUTOFF_LEVELS - 1)
        )

    def is_broken(self, value: Column, cutoff: Column) -> Column:
        return value > cutoff if self.lenient > self.strict else value < cutoff

    def rungs_passed(self) -> Column:
        cutoffs = lit([self.cutoff(level) for level in range(NUM_CUTOFF_LEVELS)])
        value = expr(self.value)
        return NUM_CUTOFF_LEVELS - size(
            F.filter(cutoffs, lambda cutoff: self.is_broken(value, cutoff))
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", lenient=4, strict=0.1),
    Rule("long_words", "try_divide(word_chars, n_words)", lenient=100, strict=10),
    Rule("short_words", "try_divide(word_chars, n_words)", lenient=1, strict=3),
    Rule("stutters", "try_divide(n_stutters, n_words)", lenient=0.95, strict=0.2),
    Rule("capitals", "try_divide(n_capitals, word_chars)", lenient=0.95, strict=0.3),
    Rule(
        "repeated_lines", "try_divide(n_dup_lines, n_words)", lenient=0.95, strict=0.05
    ),
)


@dataclass(frozen=True)
class RiskBound:
    """With probability `confidence`, no stratum's false rejection rate exceeds `false_rejection`.

    Applies to documents that pass the base rules, assuming the holdout is a random sample of them.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def is_met(self, n_rejected: int, n_good: int, strata: int) -> bool:
        """Return whether the Clopper-Pearson upper bound on the rejection rate meets the limit."""
        return (
            binomial_cdf(n_rejected, n_good, self.false_rejection)
            <= (1 - self.confidence) / strata
        )


@dataclass(frozen=True)
class Cutoffs:
    """Rule cutoffs per stratum. A rule without a cutoff is disabled.

    The `None` stratum pools null strata, unseen strata and those with too few labels to be
    calibrated separately.
    """

    column: str
    rules: Sequence[Rule]
    by_stratum: Mapping[str | None, Mapping[str, float]]

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add a `cutoffs` column with the cutoffs for each row's `stratum`, in rule order."""

        def get_cutoffs(stratum: str | None) -> list[float | None]:
            return [
                self.by_stratum.get(stratum, {}).get(rule.name) for rule in self.rules
            ]

        pooled_cutoffs = constant(get_cutoffs(None), "array<double>")
        strata = [stratum for stratum in self.by_stratum if stratum is not None]
        if not strata:
            return df.withColumn("cutoffs", pooled_cutoffs)
        cutoffs = pa.array(map(get_cutoffs, strata), pa.list_(pa.float64()))
        lookup = df.sparkSession.createDataFrame(
            pa.table({"stratum": strata, "cutoffs": cutoffs})
        )
        joined = join_lookup(df, lookup, ["stratum"], "left")
        return joined.withColumn("cutoffs", coalesce("cutoffs", pooled_cutoffs))


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Return the exact binomial probability of at most `successes` in `trials`."""

    def pmf(k: int) -> float:
        log_coeff = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        return math.exp(log_coeff + k * math.log(p) + (trials - k) * math.log1p(-p))

    return math.fsum(map(pmf, range(successes + 1)))


def calibrate(
    measures_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskBound = RiskBound(),
    rules: Sequence[Rule] = RULES,
) -> Cutoffs:
    """Calibrate cutoffs on all measured documents whose `doc_id` has a `quality` label of 0 or 1.

    A document with both labels counts as good. Each stratum with enough labels is calibrated
    separately. Where the labels cannot establish the bound, e.g. when there are none, all rules are
    disabled.
    """
    doc_labels = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = materialize(doc_labels.agg((F.max("quality") == 1).alias("good")))
    levels_passed = array(*[rule.rungs_passed() for rule in rules])
    candidates = measures_df.filter(~col("base_failed")).select(
        "doc_id", col(stratum).alias("stratum"), levels_passed.alias("passed")
    )
    holdout = materialize(join_lookup(candidates, doc_labels, ["doc_id"]))
    eligible_strata = _strata_with_enough_labels(holdout, risk)

    # Append an entry for the combined rules: the first level at which any rule rejects.
    with_joint_level = array_append("passed", array_min("passed"))
    exploded = holdout.select(
        when(col("stratum").isin(eligible_strata), col("stratum")).alias("stratum"),
        posexplode(with_joint_level).alias("rule", "rung"),
        "good",
    )
    histograms = defaultdict(Counter)
    for name, rule, level, is_good, count in (
        exploded.groupBy(*exploded.columns).count().collect()
    ):
        histograms[name][rule, level, is_good] = count
    by_stratum = {
        name: _select_cutoffs(counts, rules, risk, len(histograms))
        for name, counts in histograms.items()
    }
    return Cutoffs(stratum, rules, by_stratum)


def apply_quality_rules(measures_df: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Add `broken_rules` and `kept`, which is true if all calibrated and base rules pass.

    A value equal to its cutoff passes.
    """
    values = array(*[expr(rule.value).cast("double") for rule in cutoffs.rules])
    packed = cutoffs.add_to(
        pack_rows(measures_df, stratum=col(cutoffs.column), values=values)
    )
    violations = [
        when(rule.is_broken(col("values")[index], col("cutoffs")[index]), rule.name)
        for index, rule in enumerate(cutoffs.rules)
    ]
    evaluated = unpack_rows(packed, broken_rules=array_compact(array(*violations)))
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def assess_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", **options
) -> DataFrame:
    """Compute measures, calibrate cutoffs and apply the rules with a single scan of the text.

    Returns one row per document, without `text`. Only `doc_id`, `text` and the stratum column are
    read. A document with a null id is unlabelled, and one with a null stratum uses the pooled
    cutoffs. Documents with null or empty text are rejected.
    """
    projected = docs.select("doc_id", "text", col(stratum).alias("stratum"))
    measures_df = materialize(
        with_quality_measures(projected.withColumn("key", document_key())).drop("text")
    )
    return apply_quality_rules(
        measures_df, calibrate(measures_df, labels, "stratum", **options)
    )


def drop_rejected(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged. Duplicate rows share one outcome."""
    rejected_keys = materialize(
        assess_quality(docs, labels, **options)
        .filter(~col("kept"))
        .select("key")
        .distinct()
    )
    return unpack_rows(
        pack_rows(docs, key=document_key()).join(rejected_keys, "key", "left_anti")
    )


def _strata_with_enough_labels(holdout: DataFrame, risk: RiskBound) -> list[str]:
    good_counts = (
        holdout.filter(col("good") & col("stratum").isNotNull())
        .groupBy("stratum")
        .count()
    )
    # Below this sample size, even a single stratum with no false rejections cannot meet the bound.
    has_min_samples = (
        F.pow(lit(1 - risk.false_rejection), "count") <= 1 - risk.confidence
    )
    ranked = sorted(
        good_counts.filter(has_min_samples).collect(), key=lambda row: (-row[1], row[0])
    )
    return [
        name
        for rank, (name, count) in enumerate(ranked, start=1)
        if risk.is_met(0, count, strata=rank + 1)
    ]


def _select_cutoffs(
    counts: Counter, rules: Sequence[Rule], risk: RiskBound, strata: int
) -> dict[str, float]:
    """Select a stratum's cutoffs from holdout counts keyed by (rule, first failed level, good)."""

    def count_rejected_by_level(rule_index: int, is_good: bool) -> list[int]:
        return list(
            accumulate(
                counts[rule_index, level, is_good]
                for level in range(NUM_CUTOFF_LEVELS + 1)
            )
        )

    *joint_rejected, n_good = count_rejected_by_level(len(rules), True)
    n_valid_levels = len(
        list(takewhile(lambda n: risk.is_met(n, n_good, strata), joint_rejected))
    )
    cutoffs = {}
    for index, rule in enumerate(rules):
        bad_rejected, good_rejected = count_rejected_by_level(
            index, False
        ), count_rejected_by_level(index, True)
        gain, level = max(
            ((bad_rejected[i] - good_rejected[i], i) for i in range(n_valid_levels)),
            default=(-1, None),
        )
        if gain >= 0:
            cutoffs[rule.name] = rule.cutoff(level)
    return cutoffs
