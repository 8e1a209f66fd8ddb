"""Mixing sources to target weights.

Every document gets a random key from a hash of its id. Ordered by that key,
each source is a random sequence of documents, and the mix takes the sequence
from its start, beginning again at its end, until the source's budget is met.
What it takes is therefore a number of whole passes and one cut key per source.
To find the cut, sizes are summed over ranges of the key; only the one range of
each source in which its budget ends is ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.frames import join_small, stored

#: Documents in one range of keys, on average.
RANGE_DOCS = 20_000


def word_count(text: str | Column) -> Column:
    """Words of a text: runs of characters other than blanks and 0x09-0x0D. A null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_passes: float) -> DataFrame:
    """Add each source's ``target`` to a table of (source, source_size).

    Sources in code point order, null last, take the weights in turn, and
    divide ``share`` times all sizes by weight. No target exceeds
    ``max_passes`` times the source's size; what that leaves is divided again
    among the others. Ordered by how soon they reach that limit, the sources
    at it are the first ones, so one running sum finds the common level.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()

    def left(column: str, total: Column) -> Column:
        return total - F.coalesce(F.sum(column).over(before), F.lit(0.0))

    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    return (
        sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_passes)))
        .withColumn("level", left("limit", budget) / left("weight", F.sum("weight").over(everything)))
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
        .drop("weight", "limit", "level")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_passes: float = 2.0,
    size: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """Tell how often the mix takes each document.

    ``docs`` has doc_id, text and source. Added columns, which replace any of
    the same names: ``size`` (words, or the given expression), ``source_size``,
    ``target`` and ``copies``. The budget of a source ends inside some
    document; that one is taken if more than half of it lies within. Rows with
    the same doc_id are taken together. Sources without words take nothing.
    The same documents give the same mix, whatever their order.
    """
    size = word_count(F.col("text")) if size is None else size
    added = ["size", "source_size", "target", "copies"]
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.withColumns({"__size": size, "__key": key}).drop(*added).withColumnRenamed("__size", "size")
    sizes = stored(sized.select("source", "size", F.col("__key").alias("key")), "mix-sizes")

    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = stored(source_targets(totals, weights, share, max_passes), "mix-targets")
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = targets.withColumn("passes", passes).withColumn("rest", F.col("target") - passes * F.col("source_size"))

    ranges = F.ceil(F.col("docs") / RANGE_DOCS)
    place = (F.shiftrightunsigned("key", 32) * ranges / F.lit(2**32)).cast("long")
    placed = join_small(sizes, targets.select("source", "docs", "rest"), ["source"]).withColumn("range", place)
    sums = placed.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    in_order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ends = sums.withColumn("range_end", F.sum("words").over(in_order))
    last = ends.where("range_end > rest and range_end - words <= rest").select(
        "source", "range", (F.col("range_end") - F.col("words")).alias("range_start")
    )
    inside = join_small(placed, stored(last, "mix-ranges"), ["source", "range"], "inner")
    by_key = Window.partitionBy("source").orderBy(F.shiftrightunsigned("key", 32), "key")
    reached = F.col("range_start") + F.sum("size").over(by_key) - F.col("size") / 2
    order = F.struct(F.shiftrightunsigned("key", 32).alias("high"), F.col("key").alias("low"))
    cuts = inside.withColumn("reached", reached).where("reached < rest").groupBy("source").agg(F.max(order).alias("cut"))
    starts = last.select("source", F.col("range").alias("cut_range"))
    plan = targets.join(starts.withColumnRenamed("source", "s1"), F.col("source").eqNullSafe(F.col("s1")), "left")
    plan = plan.join(cuts.withColumnRenamed("source", "s2"), F.col("source").eqNullSafe(F.col("s2")), "left")
    own = ["docs", "passes", "cut_range", "cut"]
    plan = stored(plan.select("source", "source_size", "target", *(F.col(c).alias(f"__{c}") for c in own)), "mix-cuts")

    taken = join_small(sized, plan, ["source"])
    high = F.shiftrightunsigned("__key", 32)
    here = (high * F.ceil(F.col("__docs") / RANGE_DOCS) / F.lit(2**32)).cast("long")
    before_cut = F.struct(high.alias("high"), F.col("__key").alias("low")) <= F.col("__cut")
    partly = (here < F.col("__cut_range")) | F.coalesce((here == F.col("__cut_range")) & before_cut, F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("__passes") + F.coalesce(partly, F.lit(False)).cast("long")).otherwise(0)
    return taken.withColumn("copies", copies).drop("__key", *(f"__{c}" for c in own))


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with the columns it came with."""
    marked = docs.select("doc_id", "text", "source", F.struct("*").alias("__row"))
    mix = mix_sources(marked, **options)
    return mix.select("__row", F.explode(F.expr("array_repeat(0, int(copies))"))).select("__row.*")
