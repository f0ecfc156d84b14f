"""Mixing sources to target weights by systematic sampling, with built-in functions only.

Each source gets a target in words. The expected copies of its documents are added up, shifted by one random
offset, and a document is emitted once for every integer that the sum crosses. Documents are lined up by size,
so the words taken from a source miss its target by less than its longest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userlake.llm.frames import unique_column_name
from userlake.operators.ordered import group_sum, with_window_measures, sum_before
from userlake.operators.skew import MAX_HOT_KEYS, HotKeys, lookup
from userlake.session import materialize_table

# Sums of decimals do not depend on the order of addition, so reruns agree however the rows are partitioned.
_COPIES_TYPE = "decimal(18,12)"
# Documents of one source and size are split into this many slices, however many of them there are.
_NUM_SALTS = 4096


def word_count(text: Column | str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the sources in code point order, null last, take the weights of ``cycle`` in turn."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    placed = with_window_measures(
        sources, [], ["unnamed", "source"], {"place": sum_before(F.lit(1))}
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return placed.select(
        "source",
        F.get(weights, (F.col("place") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, its source's ``source_size`` and ``target``, and the ``copies`` that the mix takes of each row.

    The sources divide ``share`` times the sum of all sizes by their ``weights`` (``source``, ``weight``). No
    target exceeds ``max_copies`` times its source's size; the excess goes to the others by weight.

    The null source is a source like any other. One without a positive weight gets nothing, and repeated
    weights add up. A null size is 0, and rows of size 0 get no copy. Ties in size are ordered by a hash of
    ``doc_id``; repeated rows are sampled one by one. The rows of ``docs`` are shuffled once.
    """
    docs = docs.withColumn("size", F.coalesce(size, F.lit(0)).cast("long"))
    key = unique_column_name(docs, "slice")
    plan = unique_column_name(docs, "plan")
    salt = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_NUM_SALTS)).alias("salt")
    slices = materialize_table(docs.groupBy(_source_join_key(), "size", salt).count())

    # The largest sources are always summed in ranges, so that none of them ever lies in one task.
    largest = (
        slices.groupBy(F.xxhash64("origin"))
        .count()
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    hot = HotKeys(("origin",), tuple(origin_hash for origin_hash, _ in largest))
    rate = (
        F.when(F.col("size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0)
        .cast(_COPIES_TYPE)
    )
    rated = lookup(
        slices,
        _compute_source_targets(slices, weights, share, max_copies),
        ["origin"],
        hot=hot,
    ).withColumn("rate", rate)
    expected = F.col("rate") * F.col("count").cast("decimal(12,0)")
    summed = with_window_measures(
        rated, ["origin"], ["size", "salt"], {"before": sum_before(expected)}, hot
    )

    offset = (F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(10**9)) / 10**9).cast(
        _COPIES_TYPE
    )
    start = (F.col("before").cast("decimal(30,12)") + offset).alias("start")
    plans = summed.select(
        F.struct("origin", "size", "salt").alias(key),
        F.struct("source_size", "target", "rate", start).alias(plan),
    )
    own = F.col(plan)
    so_far = (
        Window.partitionBy(key)
        .orderBy("doc_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    reached = own["start"] + F.sum(own["rate"]).over(so_far)
    copies = (F.floor(reached) - F.floor(reached - own["rate"])).cast("int")
    return (
        docs.withColumn(key, F.struct(_source_join_key(), "size", salt))
        .join(plans, key)
        .withColumns(
            {
                "source_size": own["source_size"],
                "target": own["target"],
                "copies": copies,
            }
        )
        .drop(key, plan)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The mix itself, by words of ``text``: each row, unchanged, as often as :func:`plan_mix` takes it."""
    wrapped = docs.select("doc_id", "source", F.struct("*").alias("row"))
    planned = plan_mix(
        wrapped, weights, word_count("row.text"), share, max_copies, seed
    )
    return planned.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _source_join_key() -> Column:
    """The source as a join key that also matches when it is null."""
    return F.struct("source").alias("origin")


def _compute_source_targets(
    slices: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Each source's size and target, by water filling: ``target = min(cap, level * weight)``."""
    usable = weights.filter((F.col("weight") > 0) & (F.col("weight") < float("inf")))
    sizes = slices.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    sources = materialize_table(
        sizes.join(
            usable.groupBy(_source_join_key()).agg(
                F.sum("weight").cast("double").alias("weight")
            ),
            "origin",
            "left",
        )
    )
    cap = F.col("source_size") * max_copies
    totals = {
        "all_sizes": group_sum(F.col("source_size")),
        "all_weights": group_sum(F.col("weight")),
        "earlier_caps": sum_before(F.when(F.col("weight").isNotNull(), cap)),
        "earlier_weights": sum_before(F.col("weight")),
    }
    # Sources reach their caps in the order of cap / weight. Supposing that exactly those before some
    # source are capped gives a level that is never too high, and is right for one of them.
    ordered = with_window_measures(
        sources.withColumn("full_at", cap / F.col("weight")),
        [],
        ["full_at", "origin"],
        totals,
    )
    left_over = share * F.col("all_sizes") - F.col("earlier_caps")
    (level,) = ordered.agg(
        F.max(F.try_divide(left_over, F.col("all_weights") - F.col("earlier_weights")))
    ).first()
    target = F.least(
        cap.cast("double"), F.coalesce("weight", F.lit(0.0)) * (level or 0.0)
    )
    return sources.select("origin", "source_size", target.alias("target"))
