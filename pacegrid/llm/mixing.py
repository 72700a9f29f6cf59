"""Mix sources to target weights by entropy balancing.

Among all sampling rates (expected copies per document) that meet each source's target word count,
entropy balancing selects those closest to the original corpus in relative entropy (Hainmueller,
"Entropy balancing for causal effects", 2012). With a cap on copies, the rates have the form

    rate = min(max_copies, exp(tilt * size))

where ``tilt`` is the Lagrange multiplier of the source's constraint. Newton's method finds the
multipliers by minimizing the convex dual. Each iteration runs one join and one aggregation over the
document counts per source and size. No two constraints share a document, so the Hessian is diagonal
and the multipliers stay in a DataFrame regardless of the number of sources.

Rates are rounded to integer copy counts by Pareto sampling (Rosén, 1997), with a cutoff where each
source reaches its target. The shortest documents near the cutoff are then rounded the other way to
reduce the residual error. Each document needs only a few per-source parameters, so the texts are
never sorted or grouped.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacegrid.llm.columns import unique_column_name, word_count
from pacegrid.operators.ordering import number_rows
from pacegrid.operators.relational import null_safe_join
from pacegrid.storage import materialize, release

MAX_ITERATIONS = 100

# Convergence tolerances: absolute (in words) and relative to the target. Either one suffices.
_WORDS_OFF, _SHARE_OFF = 0.5, 1e-6

# Search this many buckets from a source's cutoff for documents that reduce its rounding error.
_CUTOFF_MARGIN_BUCKETS = 8


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The total target is ``budget`` times the corpus word count, and no document is sampled more than
    ``max_copies`` times. ``length_tilt`` is the power of document size in the rate's exponent. At 1,
    entropy is measured over documents, so the rates of long documents change most. At 0, it is
    measured over words, so all documents in a source get the same rate.
    """

    budget: float = 1.0
    max_copies: int = 2
    length_tilt: float = 1.0
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Cycle ``weights`` over the sorted distinct values of a one-column DataFrame, nulls last."""
    distinct_sources = sources.toDF("source").distinct()
    numbered = number_rows(
        distinct_sources, [F.col("source").asc_nulls_last()], place=[]
    )
    weight = F.lit(list(map(float, weights)))[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _deterministic_uniform(config: MixConfig) -> Column:
    """Return a uniform value in (0, 1) determined only by the seed, document id and text."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), config.id_column, config.text_column), 12
    )
    return (bits + 0.5) / 2.0**52


def _sampling_rate(size: Column, tilt: Column, config: MixConfig) -> Column:
    """Return the sampling rate. Zero-word documents are unconstrained and get 1 in used sources."""
    capped_rate = F.least(
        F.exp(tilt * F.pow(size, config.length_tilt)), F.lit(float(config.max_copies))
    )
    return F.when(size > 0, capped_rate).otherwise((tilt > -math.inf).cast("double"))


def _rounding_priority(rate: Column, draw: Column) -> Column:
    """Return the priority for rounding up; P(priority < 0.5) is the rate's fractional part."""
    fraction = rate - F.floor(rate)
    odds = draw * (1 - fraction)
    return F.when(fraction > 0, odds / (odds + fraction * (1 - draw)))


def _is_near_cutoff(priority: Column, cutoff: Column, margin: Column) -> Column:
    """Check whether shifting ``cutoff`` by the signed ``margin`` would cross ``priority``."""
    return (priority <= cutoff) != (priority <= cutoff + margin)


def _copy_count(size: Column, draw: Column, rule: Column, config: MixConfig) -> Column:
    """Return a document's integer copy count under its source's rounding ``rule``."""
    rate = _sampling_rate(size, rule["tilt"], config)
    priority = _rounding_priority(rate, draw)
    is_short = F.struct(size, priority) <= rule["last_switched"]
    is_switched = F.coalesce(
        _is_near_cutoff(priority, rule["cutoff"], rule["reach"]) & is_short,
        F.lit(False),
    )
    is_rounded_up = (priority <= rule["cutoff"]) != is_switched
    return (F.floor(rate) + F.when(is_rounded_up, 1).otherwise(0)).cast("int")


def _allocate_budget(
    size_counts: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from sources at capacity."""
    totals = size_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size"),
        F.sum("count").alias("documents"),
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = null_safe_join(totals, weights, ["source"], "left")
    sources = materialize(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    weight = F.col("weight")
    capacity = F.col("source_size") * float(config.max_copies)
    words_per_weight, previous_capped_count = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= capacity
        capped_count, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= previous_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, capacity)
            )
        words_per_weight = (
            config.budget * total_words - capped_words
        ) / uncapped_weight
        previous_capped_count = capped_count


def _newton_step(
    size_counts: DataFrame, state: DataFrame, config: MixConfig
) -> DataFrame:
    """Step each ``tilt`` towards the dual's minimum, which is bracketed by ``low`` and ``high``."""
    size = F.col("size")
    tilt = F.col("tilt")
    target = F.col("target")
    rate = _sampling_rate(size, tilt, config)
    expected_words = F.col("count") * size * rate
    curvature = F.when(
        rate < config.max_copies, expected_words * F.pow(size, config.length_tilt)
    )
    derivatives = null_safe_join(size_counts, state, ["source"]).groupBy(state.columns)
    derivatives = derivatives.agg(
        (F.sum(expected_words) - target).alias("gradient"),
        F.sum(curvature).alias("hessian"),
    )

    gradient = F.col("gradient")
    converged = F.abs(gradient) <= F.greatest(F.lit(_WORDS_OFF), target * _SHARE_OFF)
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(gradient, "hessian")
    # The cap on copies makes the gradient non-smooth, so bisect if a step leaves the bracket.
    next_tilt = F.when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)
    updates = {
        "tilt": F.when(converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
        "met": converged,
    }
    return derivatives.withColumns(updates).select(state.columns)


def _solve_tilts(
    size_counts: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve the dual for each source's tilt: -inf if it is unused, +inf if it is at capacity."""
    target = F.col("target")
    source_size = F.col("source_size")
    initial_tilt = (
        F.when(F.col("weight") * config.budget <= 0, -math.inf)
        .when(target >= source_size * config.max_copies, math.inf)
        .otherwise(0.0)
    )
    # Sizes are at least 1, so the multiplier for one-word documents bounds the magnitude.
    tilt_bound = F.abs(F.log(F.try_divide(target, source_size))) + 1
    initial_state = {
        "tilt": initial_tilt,
        "low": -tilt_bound,
        "high": tilt_bound,
        "met": F.lit(False),
    }
    state = materialize(targets.withColumns(initial_state))
    for _ in range(MAX_ITERATIONS):
        previous_state = state
        state = materialize(_newton_step(size_counts, state, config))
        release(previous_state)
        if state.filter(~F.col("met")).isEmpty():
            return state.select("source", "source_size", "documents", "target", "tilt")
    raise RuntimeError(f"The mix has not converged in {MAX_ITERATIONS} iterations")


def _preceding_word_count(partition_by: Sequence[str], *order_by: str) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*map(F.asc_nulls_last, order_by))
    return F.sum("words").over(window) - F.col("words")


def _find_candidate_cutoffs(bucketed_docs: DataFrame) -> DataFrame:
    """Find the two ``cutoff`` values that just undershoot and overshoot each source's target.

    A source's n priorities are grouped into about sqrt(n) buckets (``band``). Window functions run
    only over the bucket totals, then over the documents in the bucket that reaches the target.
    """
    size = F.col("size")
    words = F.col("words")
    remaining_words = F.col("owed")
    rounding_budget = F.col("target") - F.sum("certain").over(
        Window.partitionBy("source")
    )
    cutoff_buckets = materialize(
        bucketed_docs.groupBy("source", "target", "band")
        .agg(F.sum(size).alias("words"), F.sum(size * F.floor("rate")).alias("certain"))
        .withColumn("owed", rounding_budget - _preceding_word_count(["source"], "band"))
        .filter(F.col("band").isNotNull() & (remaining_words > 0))
        .groupBy("source")
        .agg(F.max("band").alias("band"), F.min(remaining_words).alias("owed"))
    )
    is_selected = (
        F.col("before") + F.when(F.col("past"), 0).otherwise(words) < remaining_words
    )
    return (
        null_safe_join(bucketed_docs, cutoff_buckets, ["source", "band"])
        .groupBy("source", "bands", "band", "owed", "priority")
        .agg(F.sum(size).alias("words"))
        .withColumn("before", _preceding_word_count(["source"], "priority"))
        .withColumn("past", F.explode(F.lit([False, True])))
        .withColumn(
            "reach",
            F.when(F.col("past"), -1).otherwise(1)
            * _CUTOFF_MARGIN_BUCKETS
            / F.col("bands"),
        )
        .groupBy("source", "reach")
        .agg(
            F.max(
                F.when(is_selected, F.col("priority")).otherwise(F.col("band"))
            ).alias("cutoff"),
            F.abs(
                F.min(remaining_words) - F.sum(F.when(is_selected, words).otherwise(0))
            ).alias("gap"),
        )
    )


def _select_rounding_rules(
    doc_sizes: DataFrame, tilts: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each source's ``rule``: the cutoff with the least error after re-rounding short documents."""
    priority = _rounding_priority(F.col("rate"), F.col("draw"))
    num_buckets = F.ceil(F.sqrt("documents"))
    bucketed_docs = (
        null_safe_join(doc_sizes, tilts, ["source"])
        .withColumns(
            {
                "rate": _sampling_rate(F.col("size"), F.col("tilt"), config),
                "bands": num_buckets,
            }
        )
        .withColumns(
            {
                "priority": priority,
                "band": F.floor(priority * num_buckets) / num_buckets,
            }
        )
    )
    cutoffs = materialize(_find_candidate_cutoffs(bucketed_docs))
    words = F.col("words")
    adjusted_rules = (
        null_safe_join(bucketed_docs, cutoffs, ["source"])
        .filter(_is_near_cutoff(F.col("priority"), F.col("cutoff"), F.col("reach")))
        .groupBy(*cutoffs.columns, F.struct("size", "priority").alias("last_switched"))
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "before", _preceding_word_count(["source", "reach"], "last_switched")
        )
        .withColumn("gap", F.abs(F.col("gap") - F.col("before") - words))
    )
    candidates = cutoffs.unionByName(adjusted_rules, allowMissingColumns=True).groupBy(
        "source"
    )
    best_rules = candidates.agg(
        F.min(F.struct("gap", "cutoff", "reach", "last_switched")).alias("best")
    )
    rule = F.struct("source", "tilt", "best.cutoff", "best.reach", "best.last_switched")
    return (
        null_safe_join(tilts, best_rules, ["source"], "left")
        .withColumn("rule", rule)
        .drop("best")
    )


def _balance_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return document metadata without the text, and each source's target and rounding rule."""
    doc_sizes = materialize(
        docs.select(
            F.col(config.id_column).alias("id"),
            F.col(config.source_column).alias("source"),
            word_count(config.text_column).alias("size"),
            _deterministic_uniform(config).alias("draw"),
        )
    )
    size_counts = materialize(doc_sizes.groupBy("source", "size").count())
    tilts = _solve_tilts(
        size_counts, _allocate_budget(size_counts, weights, config), config
    )
    release(size_counts)
    return doc_sizes, materialize(_select_rounding_rules(doc_sizes, tilts, config))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each document's copy count from the ``weight`` of each ``source``.

    Returns each row's id, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, the sampling ``rate``, the number of ``copies`` and their word count (``taken``).
    Each source's sampled word count is within half a document of its target, and results are
    deterministic regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null and zero-word texts have size 0 and are kept once.
    Long texts are counted in full. Rows with the same id and text all count and are rounded the same
    way. Null ids are preserved, other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    doc_sizes, sources = _balance_sources(docs, weights, config)
    size, tilt = F.col("size"), F.col("tilt")
    copies = _copy_count(size, F.col("draw"), F.col("rule"), config)
    return null_safe_join(doc_sizes, sources, ["source"]).select(
        F.col("id").alias(config.id_column),
        "source",
        "size",
        "source_size",
        "target",
        _sampling_rate(size, tilt, config).alias("rate"),
        copies.alias("copies"),
        (copies * size).alias("taken"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mixed corpus by replicating each full row according to ``plan_mix``.

    Adds a zero-based ``copy`` index, overwriting any existing column of that name.
    """
    doc_sizes, sources = _balance_sources(docs, weights, config)
    release(doc_sizes)
    rule_column, size_column, copy_column = (
        unique_column_name(docs, stem) for stem in ("plan", "size", "copy")
    )
    rules = sources.select(F.col("rule").alias(rule_column))
    copies = _copy_count(
        F.col(size_column), _deterministic_uniform(config), F.col(rule_column), config
    )
    return (
        docs.withColumn(size_column, word_count(config.text_column))
        .join(
            rules, F.col(config.source_column).eqNullSafe(F.col(rule_column)["source"])
        )
        .withColumn(
            copy_column,
            F.explode(F.slice(F.lit(list(range(config.max_copies))), 1, copies)),
        )
        .drop(rule_column, size_column, "copy")
        .withColumnRenamed(copy_column, "copy")
    )
