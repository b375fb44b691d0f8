"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often its words should appear in the mix. Among all
rates that give each source its target, entropy balancing takes those nearest to the
corpus as it is, measured over documents. They have the form exp(lambda of the source *
words of the document), at most MAX_RATE, and Newton steps on the convex dual find the
lambdas. So a source that must shrink gives up its longest documents first, and one that
must grow repeats them. Rates then become whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import materialize

MAX_RATE = 3
NEWTON_STEPS = 60
#: Newton steps end at this relative distance from the target.
CLOSE = 1e-6
#: Documents of one source and size class are ranked in so many parts, so no task ranks a whole source.
PARTS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, weight: Column) -> DataFrame:
    """Share the words of all ``sources`` (source, source_size) by weight, at most MAX_RATE times a source's own.

    What exceeds a cap is shared among the others by weight until none is above. Sources
    reach their cap in the order of size over weight, so running sums settle who is capped.
    """
    rows = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(MAX_RATE)))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = rows.select(
        "*",
        F.sum("source_size").over(everything).alias("total"),
        F.coalesce(F.sum("cap").over(before), F.lit(0.0)).alias("capped"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("open_weight"),
    )
    fill = (F.col("total") - F.col("capped")) / F.col("open_weight")
    rows = rows.withColumn("level", F.when(fill * F.col("weight") < F.col("cap"), fill))
    # The first source that stays below its cap sets the level for itself and all after it.
    order = F.struct((F.col("cap") / F.col("weight")).alias("ratio"), "source", "level")
    level = F.min(F.when(F.col("level").isNotNull(), order)).over(everything)["level"]
    return rows.select("source", "source_size", F.least(F.coalesce(level * F.col("weight"), F.col("cap")), F.col("cap")).alias("target"))


def balanced_tilts(classes: DataFrame, targets: DataFrame) -> DataFrame:
    """The tilt lambda of each source with which its words, times their rates, add up to its target.

    classes: nth (source), words, mean (words of a document: none, or 1 and more). targets: nth,
    source_size, target (at most MAX_RATE times the size). Newton steps on the dual: Spark
    sums its gradient and curvature over all classes. A step that leaves the bracket of the
    solution is replaced by the bracket's middle, so every source converges.

    Returns nth, tilt.
    """
    top = F.log(F.lit(float(MAX_RATE)))
    share = F.try_divide("target", "source_size")
    # With one word or more in every document the solution lies between these two.
    state = materialize(targets.select(
        "nth", "target", F.lit(0.0).alias("tilt"), F.log(F.least(share, F.lit(1.0))).alias("low"), F.when(share > 1, top).otherwise(0.0).alias("high"),
    ))
    for _ in range(NEWTON_STEPS):
        weighed = F.col("words") * tilted_rate(F.col("tilt"), F.col("mean"))
        bend = F.when(F.col("tilt") * F.col("mean") < top, weighed * F.col("mean"))
        sums = classes.select("nth", "words", "mean").join(state, "nth").groupBy("nth", "target", "tilt", "low", "high").agg(F.sum(weighed).alias("reached"), F.sum(bend).alias("slope"))
        under = F.col("reached") <= F.col("target")
        sums = sums.withColumn("low", F.when(under, F.col("tilt")).otherwise(F.col("low"))).withColumn("high", F.when(under, F.col("high")).otherwise(F.col("tilt")))
        done = F.abs(F.col("reached") - F.col("target")) <= CLOSE * F.col("target")
        step = F.col("tilt") + F.try_divide(F.col("target") - F.col("reached"), "slope")
        moved = F.when(done, F.col("tilt")).when((step > F.col("low")) & (step < F.col("high")), step).otherwise((F.col("low") + F.col("high")) / 2)
        state = materialize(sums.select("nth", "target", moved.alias("tilt"), "low", "high", done.alias("done")))
        if state.where("not done").isEmpty():
            break
    return state.select("nth", "tilt")


def tilted_rate(tilt: Column, words: Column) -> Column:
    return F.exp(F.least(tilt * words, F.log(F.lit(float(MAX_RATE)))))


def mix(docs: DataFrame) -> DataFrame:
    """Copies of each document such that every source's words come near its target.

    docs: doc_id (unique), text, source; null text has no words, null is a source of its
    own. Sources in code point order weigh 1, 2, 3, 1, 2, 3 and so on; the sources are a
    list that one task can order.

    Documents of one size class (steps of 9 %) share a rate, that of their mean size. Whole
    copies: a rate of 1.3 gives each document one copy and some a second. Those are
    counted out by size class, from the largest down; what a class misses
    or exceeds passes to the next smaller one, so the total ends within a small document of
    its target. Within a class a hash of doc_id decides. The result is the same on reruns.
    Other columns are left out; an empty table gives an empty result.

    Returns doc_id, size, source_size, target, copies, taken.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = sized.withColumn("class", F.when(F.col("size") > 0, F.floor(8 * F.log2("size"))).otherwise(-1).cast("int"))
    sized = materialize(sized.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")))
    parts = materialize(sized.groupBy("source", "class", "part").agg(F.count("*").alias("n"), F.sum("size").alias("words")))

    sources = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("nth", F.row_number().over(in_order) - 1)
    targets = capped_targets(sources, (F.col("nth") % 3 + 1).cast("double"))
    targets = materialize(targets.join(sources.select(F.col("source").alias("_source"), "nth"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))

    # From the largest class down: how many documents of the class get one copy more.
    classes = parts.groupBy("source", "class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    named = targets.select(F.col("source").alias("_source"), "nth", "source_size", "target")
    classes = classes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("mean", F.col("words") / F.col("n"))
    classes = materialize(classes)
    rate = tilted_rate(F.col("tilt"), F.col("mean"))
    rated = classes.join(balanced_tilts(classes, targets), "nth").withColumn("whole", F.floor(rate).cast("int")).withColumn("rest", rate - F.floor(rate))
    listed = rated.groupBy("source", "source_size", "target").agg(F.reverse(F.array_sort(F.collect_list(F.struct("class", "n", "words", "whole", "rest")))).alias("classes"))
    plan_type = "struct<owed:double,plan:array<struct<class:int,whole:int,extra:bigint>>>"

    def count_out(state: Column, c: Column) -> Column:
        owed = state["owed"] + c["words"] * c["rest"]
        mean = c["words"] / c["n"]
        extra = F.when(mean > 0, F.least(F.greatest(F.round(owed / mean), F.lit(0)), c["n"])).otherwise(0).cast("long")
        plan = F.concat(state["plan"], F.array(F.struct(c["class"].alias("class"), c["whole"].alias("whole"), extra.alias("extra"))))
        return F.struct((owed - extra * mean).alias("owed"), plan.alias("plan")).cast(plan_type)

    empty = F.struct(F.lit(0.0).alias("owed"), F.array().alias("plan")).cast(plan_type)
    plans = listed.select("source", "source_size", "target", F.explode(F.aggregate("classes", empty, count_out)["plan"]).alias("p"))
    plans = plans.select("source", "source_size", "target", "p.*")

    # Parts take their documents in turn until the class has enough.
    before = Window.partitionBy("source", "class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    same = lambda a, b, names: [a["source"].eqNullSafe(b["source"]), *[a[k] == b[k] for k in names]]
    todo = offsets.join(plans, same(offsets, plans, ["class"])).select(
        offsets["source"], offsets["class"], "part", "before", "source_size", "target", "whole", "extra"
    )
    rank = F.row_number().over(Window.partitionBy("source", "class", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    ranked = sized.withColumn("rank", rank)
    joined = ranked.join(todo, same(ranked, todo, ["class", "part"]))
    copies = F.col("whole") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("int")
    joined = joined.withColumn("copies", F.when(F.col("size") > 0, F.least(copies, F.lit(MAX_RATE))).otherwise(0))
    return joined.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def source_mix(spark, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("copies")
