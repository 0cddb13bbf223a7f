"""Mix text sources to target weights under a token budget.

The sources form a tree of domains, languages and sources. The budget flows from the root to the
leaves in proportion to the weights of siblings. A subtree that cannot use its share, even when
its texts are repeated ``epochs`` times, takes what it can, and its siblings share the rest by
their weights; only what all siblings together cannot use goes back to the level above.

A leaf then reads its documents in the seeded order of epoch 0, again in that of epoch 1 and so
on, until its budget is met: whole epochs, and a prefix of the last one.

Only DataFrame functions are used. Documents are counted by leaf and by a slice of the seeded
order first; only the one slice of each leaf in which its budget ends is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.llm.storage import saved

LEVELS = ("domain", "lang", "source")
SEED = 7
SLICES = 4096
EPOCHS = 4
LONG_CHARS = 2000
# Weights of the mix; a name that is not listed has weight 1.
WEIGHTS: dict[str, dict[str, float]] = {
    "domain": {"long": 3.0, "short": 2.0},
    "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}


def token_count(text: str) -> Column:
    """Tokens of a text at four UTF-8 bytes each, one at least; a null text counts as empty."""
    size = F.coalesce(F.octet_length(text), F.lit(0))
    return F.greatest(F.ceil(size / 4), F.lit(1)).cast("long")


def length_domain(text: str) -> Column:
    """Documents by form: long texts and short ones."""
    long = F.char_length(F.coalesce(text, F.lit(""))) >= LONG_CHARS
    return F.when(long, "long").otherwise("short")


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping, total: int) -> DataFrame:
    """Share ``total`` among ``leaves`` (the columns ``levels`` and ``capacity``).

    At each level siblings are raised together, in proportion to their weights, until the budget
    of their parent is used; those that reach their capacity stop there. The capacity of an
    inner node is that of its leaves, so a shortage reaches an ancestor's siblings only when the
    whole subtree is full. Nulls are a name like any other. A weight of 0 leaves a name out: its
    leaves have no capacity.
    """

    def weight_of(level: str) -> Column:
        pairs = [F.lit(x) for name, weight in weights.get(level, {}).items() for x in (name, float(weight))]
        return F.coalesce(F.create_map(*pairs)[F.col(level)], F.lit(1.0)) if pairs else F.lit(1.0)

    left_out = F.array_contains(F.array(*map(weight_of, levels)), 0.0)
    leaves = leaves.withColumn("capacity", F.when(left_out, 0).otherwise(F.col("capacity")))
    shared = leaves.withColumn("__budget", F.lit(float(total)))
    for depth, level in enumerate(levels):
        parent, node = list(levels[:depth]), list(levels[: depth + 1])
        weight = F.when(weight_of(level) == 0, 1.0).otherwise(weight_of(level))
        nodes = (
            shared.groupBy(*node)
            .agg(F.sum("capacity").cast("double").alias("__room"), F.first("__budget").alias("__b"))
            .withColumn("__w", weight)
        )
        # Siblings in the order in which they fill up. Those before a node are full; the node is
        # full too if the level that the rest would reach is above its own.
        filling = Window.partitionBy(*parent).orderBy(F.col("__room") / F.col("__w"), level)
        full = F.coalesce(F.sum("__room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("__w").over(filling.rowsBetween(0, Window.unboundedFollowing))
        reached = F.greatest((F.col("__b") - full) / rest, F.lit(0.0))
        nodes = nodes.withColumn("__level", reached)
        # The first node that is not full has the highest such level, and it holds for the rest.
        top = F.max(F.when(F.col("__level") * F.col("__w") <= F.col("__room"), F.col("__level")))
        every = Window.partitionBy(*parent)
        share = F.least("__room", F.coalesce(top.over(every), F.lit(float("inf"))) * F.col("__w"))
        nodes = nodes.select(*[F.col(c).alias(f"__n_{c}") for c in node], share.alias("__share"))
        same = [F.col(c).eqNullSafe(F.col(f"__n_{c}")) for c in node]
        shared = shared.join(nodes, same).select(*leaves.columns, F.col("__share").alias("__budget"))
    return shared.withColumnRenamed("__budget", "budget")


def mixed(
    docs: DataFrame,
    levels: Sequence[str] = LEVELS,
    weights: Mapping = WEIGHTS,
    total: int | None = None,
    epochs: int = EPOCHS,
    seed: int = SEED,
    text: str = "text",
) -> DataFrame:
    """The selected rows of ``docs`` with ``tokens`` and ``copies``, how often each is read.

    ``total`` is the budget in tokens, by default that of one reading of all documents. The
    document in which a leaf's budget ends is still read. Rows with equal keys are selected one
    by one; columns called tokens or copies are replaced. An empty table gives an empty result.
    """
    docs = docs.withColumn("tokens", token_count(text)).drop("copies")
    order = F.xxhash64(F.lit(seed), "doc_id")
    docs = docs.withColumn("__slice", F.shiftrightunsigned(order, 52).cast("int"))
    counts = saved(
        docs.groupBy(*levels, "__slice").agg(F.sum("tokens").alias("__tokens")), "mixture-counts"
    )
    leaves = counts.groupBy(*levels).agg(F.sum("__tokens").alias("__all"))
    if total is None:
        total = leaves.agg(F.sum("__all")).first()[0] or 0
    leaves = saved(leaves.withColumn("capacity", F.col("__all") * epochs), "mixture-leaves")
    shares = budgets(leaves, levels, weights, total).select(
        *levels,
        F.floor(F.col("budget") / F.col("__all")).alias("__whole"),
        (F.col("budget") % F.col("__all")).alias("__rest"),
    )
    shares = saved(shares, "mixture-shares").select(
        *[F.col(c).alias(f"__p_{c}") for c in levels], "__whole", "__rest"
    )
    same = [F.col(c).eqNullSafe(F.col(f"__p_{c}")) for c in levels]

    # The partial epoch starts at a slice that depends on the number of whole epochs before it.
    turn = F.pmod(F.col("__slice") + F.hash("__whole", F.lit(seed)), F.lit(SLICES))
    running = Window.partitionBy(*levels).orderBy("__turn")
    before = F.sum("__tokens").over(running.rowsBetween(Window.unboundedPreceding, -1))
    ends = (
        counts.join(shares, same)
        .withColumn("__turn", turn)
        .withColumn("__left", F.col("__rest") - F.coalesce(before, F.lit(0)))
        .where("__left > 0")
        .groupBy(*levels)
        .agg(F.max_by(F.struct(F.col("__turn").alias("turn"), F.col("__left").alias("left")), "__turn").alias("__end"))
        .select(*[F.col(c).alias(f"__e_{c}") for c in levels], "__end")
    )
    ends = shares.join(
        ends, [F.col(f"__p_{c}").eqNullSafe(F.col(f"__e_{c}")) for c in levels], "left"
    ).select(*shares.columns, "__end")
    ends = saved(ends, "mixture-ends")

    rows = [c for c in docs.columns if c != "__slice"]
    placed = docs.join(ends, same).withColumn("__turn", turn)
    last = F.coalesce(F.col("__turn") == F.col("__end.turn"), F.lit(False))
    inner = placed.where(~last).withColumn(
        "__more", F.coalesce(F.col("__turn") < F.col("__end.turn"), F.lit(False)).cast("int")
    )
    within = Window.partitionBy(*levels).orderBy(order, "doc_id", "tokens")
    used = F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, -1))
    ending = placed.where(last).withColumn(
        "__more", (F.coalesce(used, F.lit(0)) < F.col("__end.left")).cast("int")
    )
    copies = (F.col("__whole") + F.col("__more")).cast("int").alias("copies")
    return inner.unionByName(ending).select(*rows, copies).where("copies > 0")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents selected for the mix: where each belongs, its tokens and how often it is read."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    docs = docs.withColumn("domain", length_domain("text"))
    return mixed(docs).select("doc_id", *LEVELS, "tokens", "copies")
