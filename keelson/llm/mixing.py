"""Mix sources to target weights: decide how often each document is taken.

Every source gets a target number of words. A document's expected number of
copies is its source's target over its source's size; the whole part is taken
for certain and the fraction is settled by pivotal rounding: two fractional
documents exchange expected words at random until one of them is whole, which
leaves the sum of the source unchanged. Blocks of documents are settled in
parallel; each leaves at most one fractional document, and those are settled
in the next, smaller round, until one per source is left, which is rounded to
the nearer side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.common import WORD, let, read_table
from keelson.session import written

# Documents settled together by one step of the reduction tree.
BLOCK = 256
# Fractions closer than this to a whole number count as whole.
EPSILON = 1e-9

ITEM = "struct<doc_key: bigint, size: bigint, share: double>"
DECIDED = "struct<doc_key: bigint, size: bigint, extra: int>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                   share: float = 1.5, max_repeat: float = 2.0) -> DataFrame:
    """Per ``source`` its size and target.

    Sources in code-point order (missing last) take the weights in turn and
    share ``share`` times all words. A target above ``max_repeat`` times its
    source is cut to that and the excess goes to the others by weight. The
    cut sources are those with the least size per weight, so one running sum
    over the sources (a small table) gives the common level of the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (totals.withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * max_repeat)
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("most", F.col("level") * F.col("weight")).alias("target")))


def _uniform(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _settle(items: Column, seed: int) -> Column:
    """Fold a block: carry one fractional document and exchange expected words
    with the next one until either is whole."""
    item = lambda x, share: F.struct(x["doc_key"].alias("doc_key"), x["size"].alias("size"), share.alias("share"))
    decided = lambda x, share: F.array(F.struct(
        x["doc_key"].alias("doc_key"), x["size"].alias("size"),
        F.round(share).cast("int").alias("extra")))
    whole = lambda share: (share < EPSILON) | (share > 1 - EPSILON)

    def exchange(state: Column, new: Column) -> Column:
        old = state["open"]
        a, p = old["size"].cast("double"), old["share"]
        b, q = new["size"].cast("double"), new["share"]
        up, down = F.least(a * (1 - p), b * q), F.least(a * p, b * (1 - q))
        raised = _uniform(old["doc_key"], new["doc_key"], F.lit(seed)) * (up + down) < down
        moved = F.when(raised, up).otherwise(-down)
        return let(F.struct((p + moved / a).alias("p"), (q - moved / b).alias("q")), lambda s: (
            F.when(whole(s["p"]), F.struct(
                F.when(whole(s["q"]), F.lit(None).cast(ITEM)).otherwise(item(new, s["q"])).alias("open"),
                F.concat(state["done"], decided(old, s["p"]),
                         F.when(whole(s["q"]), decided(new, s["q"]))
                         .otherwise(F.array().cast(f"array<{DECIDED}>"))).alias("done")))
            .otherwise(F.struct(item(old, s["p"]).alias("open"),
                                F.concat(state["done"], decided(new, s["q"])).alias("done")))))

    def step(state: Column, new: Column) -> Column:
        return F.when(state["open"].isNull(), F.struct(item(new, new["share"]).alias("open"),
                                                       state["done"].alias("done"))
                      ).otherwise(exchange(state, new))

    start = F.struct(F.lit(None).cast(ITEM).alias("open"),
                     F.array().cast(f"array<{DECIDED}>").alias("done"))
    return F.aggregate(items, start.cast(f"struct<open: {ITEM}, done: array<{DECIDED}>>"),
                       lambda s, x: step(s, x).cast(f"struct<open: {ITEM}, done: array<{DECIDED}>>"))


def pivotal_rounding(items: DataFrame, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """``extra`` (0 or 1) for each row of (source, doc_key, size, share
    between 0 and 1), keeping every source's sum of size * share to within one
    document. Equal input gives equal output whatever the partitioning."""
    left, results, n = items, None, items.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    level = 0
    while n > 0:
        n_blocks = -(-n // block)
        spread = F.pmod(F.xxhash64("doc_key", F.lit(seed + level)), F.lit(n_blocks))
        folded = written(
            left.groupBy("source", spread.alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("doc_key", "size", "share"))).alias("items"))
            .select("source", _settle(F.col("items"), seed + level).alias("state")), "mixing")
        done = folded.select("source", F.inline("state.done"))
        left = folded.filter("state.open is not null").select("source", "state.open.*")
        if n_blocks == 1:
            last = F.round("share").cast("int")
            done = done.unionByName(left.select("source", "doc_key", "size", last.alias("extra")))
        results = done if results is None else results.unionByName(done)
        n, level = (0 if n_blocks == 1 else n_blocks), level + 1
    return results if results is not None else items.select(
        "source", "doc_key", "size", F.lit(0).alias("extra"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
                max_repeat: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words the mixture takes of each document of (doc_id, source, text).

    Returns doc_id, source, size (words of the text; a missing text has none),
    source_size, target, copies and taken (copies * size), one row per input
    row. Documents without words are taken whole-part times, which adds no
    words. A missing source is a source of its own. Rows that are equal in
    every column are rounded apart by their position among the equal ones, so
    repeated rows are each kept. An empty table gives no rows. Other columns
    are ignored.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                        .cast("bigint").alias("size"), F.xxhash64("doc_id", "text").alias("doc_key"))
    sized = written(sized, "mixing")
    # Repeated rows share a key: they are counted, and numbered when given out.
    grouped = sized.groupBy("source", "doc_id", "doc_key", "size").agg(F.count("*").alias("rows"))
    rows = grouped.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).withColumn(
        "doc_key", F.when(F.col("copy") == 1, F.col("doc_key")).otherwise(F.xxhash64("doc_key", "copy")))
    targets = source_targets(sized, weights, share, max_repeat).withColumnRenamed("source", "of_source")
    planned = (rows.join(targets, rows["source"].eqNullSafe(targets["of_source"]))
               .withColumn("expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                           .otherwise(0.0))
               .withColumn("sure", F.floor(F.col("expected") + EPSILON).cast("int"))
               .withColumn("share", F.greatest(F.col("expected") - F.col("sure"), F.lit(0.0)))
               .select("source", "doc_id", "doc_key", "size", "source_size", "target", "sure", "share"))
    planned = written(planned, "mixing")
    open_items = planned.filter((F.col("size") > 0) & (F.col("share") > EPSILON))
    extra = pivotal_rounding(open_items.select("source", "doc_key", "size", "share"), seed=seed)
    extra = extra.select(F.col("doc_key").alias("of_key"), F.col("source").alias("in_source"),
                         F.col("size").alias("of_size"), "extra")
    copies = F.col("sure") + F.coalesce("extra", F.lit(0))
    return (planned.join(extra, (planned["doc_key"] == extra["of_key"])
                         & (planned["size"] == extra["of_size"])
                         & planned["source"].eqNullSafe(extra["in_source"]), "left")
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).cast("bigint").alias("taken")))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of all documents of a data folder."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
