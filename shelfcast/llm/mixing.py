"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. An entry's virtual finish time is the source's
cumulative word count through that entry, divided by the source's target. Sorting all entries by finish time
interleaves the sources proportionally, and the stream is truncated at the word budget. A document that crosses its
source's target is split there into two entries, so a long document cannot starve another source and each source
gets its target word count. When documents must stay whole, the cutoff is rounded to the nearest document boundary.

A null source is treated as a separate source. Null or empty texts have size 0, and long texts count in full. A source
with no words or no positive weight has target 0 and is not sampled. Ties in finish time are broken by source sort
order. Duplicate rows (same source, ID and text) are queued consecutively, and the cutoff may fall between them.
Empty input gives an empty mix. Other columns are passed through unread, so their names cannot collide.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.layout import repeat_rows, stored, with_prefix_sums
from shelfcast.llm.texts import WORD
from shelfcast.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """The word budget is `budget_share` times the corpus size. Each document appears at most `max_epochs` times."""

    budget_share: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def turns(self, doc_hash: Column) -> Column:
        """Return one sort key ("turn") per epoch, giving the document's order in its source's queue."""
        return F.transform(
            F.sequence(F.lit(1), F.lit(self.max_epochs)),
            lambda epoch: F.struct(
                epoch.alias("epoch"),
                F.xxhash64(doc_hash, epoch, F.lit(self.seed)).alias("draw"),
            ),
        )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. `schedule` is the interleaved stream: (doc_id, source, turn, words, finish, position in words).

    The sample from each queue is always a prefix, so `sources` only needs each source's last turn and the amount
    taken from it to determine any document's contribution. Texts are never joined to the schedule.
    """

    recipe: MixConfig
    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def shares(self) -> DataFrame:
        """Return one row per input row: doc_id, size, source_size, target, taken (words), source and (whole) copies."""
        rows = repeat_rows(self._with_turns(self.sizes), F.col("repeats"), "repeat")
        last_words_expr = (
            "if(is_last, least(size, greatest(last_words - repeat * size, 0)), 0)"
        )
        return rows.selectExpr(
            *("doc_id", "size", "source_size", "target"),
            f"earlier_turns * size + {last_words_expr} AS taken",
            "source",
            "earlier_turns + int(is_last AND repeat < last_copies) AS copies",
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents, untruncated and with all their columns, one row per sampled copy.

        If the cutoff falls within a group of duplicate rows, one representative row is used for the sampled copies.
        """
        rows = self._with_turns(
            docs.select("source", _document_hash(), F.struct("*").alias("document"))
        )
        copy_counts = rows.selectExpr(
            "document",
            "earlier_turns + int(is_last AND last_copies = last_repeats) AS copies",
        )
        is_split = F.expr("last_copies BETWEEN 1 AND last_repeats - 1")
        if not self.sources.filter(is_split).isEmpty():
            split_groups = rows.filter(F.col("is_last") & is_split).groupBy("source")
            copy_counts = copy_counts.union(
                split_groups.agg(F.first("document"), F.first("last_copies")).drop(
                    "source"
                )
            )
        return repeat_rows(copy_counts, F.col("copies"), "copy").select("document.*")

    def _with_turns(self, df: DataFrame) -> DataFrame:
        turns = self.recipe.turns(F.col("identity"))
        last_turn = F.col("last_turn")
        return _join_by_source(df, self.sources).withColumns(
            {
                "earlier_turns": F.size(F.filter(turns, lambda turn: turn < last_turn)),
                "is_last": F.exists(turns, lambda turn: turn.eqNullSafe(last_turn)),
            }
        )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = with_prefix_sums(sources, [F.asc_nulls_last("source")], number=F.lit(1))
    weight = F.lit([float(value) for value in cycle])[
        (F.col("number") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan the mix of `docs` (doc_id, source, text) for `weights` (source, weight). Weights are summed per source."""
    size = F.zeroifnull(F.regexp_count("text", F.lit(WORD))).cast("long").alias("size")
    sizes = materialize(
        docs.groupBy("doc_id", "source", _document_hash(), size).agg(
            F.count("*").alias("repeats")
        )
    )
    source_sizes = sizes.groupBy("source").agg(
        F.expr("sum(size * repeats) AS source_size")
    )
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = materialize(_join_by_source(source_sizes, weights, "left"))
    budget = config.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    targets = sources.withColumn(
        "target", _capped_share(sources, budget, config.max_epochs)
    )
    queue_length = config.max_epochs * F.col("source_size")
    targets = stored(
        with_prefix_sums(targets, ["source"], queue_start=queue_length), "mix-targets"
    )
    schedule = _build_fair_queue_schedule(sizes, targets, math.floor(budget), config)
    last_entries = schedule.groupBy("source").agg(
        F.expr("max(struct(turn, skipped + words AS words, size, repeats))")
    )
    cutoffs = last_entries.toDF("source", "last").selectExpr(
        "source",
        *(f"last.{name} AS last_{name}" for name in ("turn", "words", "repeats")),
        "coalesce(bigint(round(try_divide(last.words, last.size))), last.repeats) AS last_copies",
    )
    source_plans = _join_by_source(targets.drop("queue_start"), cutoffs, "left")
    return MixPlan(
        config,
        sizes,
        stored(source_plans, "mix-sources"),
        schedule.drop("skipped", "size", "repeats"),
    )


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text").alias("identity")


def _join_by_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    return df.join(
        sources.withColumnRenamed("source", "_source"),
        F.expr("source <=> _source"),
        how,
    ).drop("_source")


def _capped_share(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute each source's weighted share of the budget, redistributing the excess of capped sources (water-filling).

    Sources reach their cap in order of cap / weight. For each source, assuming all earlier ones are capped gives a
    candidate level (words per unit of weight) for the rest. The true level is the maximum of these candidates.
    """
    cap = (max_epochs * F.col("source_size")).cast("double")
    weighted = sources.filter("weight > 0").withColumn(
        "runs_out", cap / F.col("weight")
    )
    with_spent = with_prefix_sums(weighted, ["runs_out", "source"], spent=cap)
    cumulative = with_prefix_sums(
        with_spent, [F.desc("runs_out"), F.desc("source")], later_weight="weight"
    )
    level = cumulative.agg(
        F.max((budget - F.col("spent")) / (F.col("weight") + F.col("later_weight")))
    ).first()[0]
    return F.when(
        F.col("weight") > 0, F.least(cap, F.col("weight") * (level or 0.0))
    ).otherwise(0.0)


def _build_fair_queue_schedule(
    sizes: DataFrame, targets: DataFrame, budget: int, config: MixConfig
) -> DataFrame:
    turns = sizes.withColumn("turn", F.explode(config.turns(F.col("identity")))).drop(
        "identity"
    )
    # Use one global prefix sum over all queues, so a large source is spread across tasks instead of causing skew.
    queued = _join_by_source(
        with_prefix_sums(turns, ["source", "turn"], offset=F.expr("size * repeats")),
        targets,
    )
    eligible = queued.withColumn("served", F.expr("offset - queue_start")).filter(
        "served < target"
    )

    in_target = "least(size * repeats, floor(target) - served)"
    split_expr = f"stack(2, true, 0L, {in_target}, false, {in_target}, size * repeats - {in_target}) AS (is_first, skipped, words)"
    entries = eligible.selectExpr("*", split_expr).filter(
        "words > 0 OR (is_first AND size = 0)"
    )
    finish_times = entries.selectExpr(
        *turns.columns,
        "skipped",
        "words",
        "(served + skipped + words) / target AS finish",
    )
    stream = with_prefix_sums(
        materialize(finish_times), ["finish", "source", "turn"], position="words"
    )
    within_budget = stream.filter(
        F.col("position") + F.sign("words").cast("long") <= budget
    )
    return within_budget.withColumn(
        "words", F.least("words", budget - F.col("position"))
    )
