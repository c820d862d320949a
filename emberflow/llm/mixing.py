"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times. The mean is the
repetition rate its source needs to reach its target share of the mix, and the draw
inverts the distribution at a number hashed from the document and a seed, so every run
and every retried task gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from emberflow.sources.tables import load

# Rate tables of at most so many rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """(source, weight): each source weighs its number of documents to the power
    ``exponent``. 1 keeps the shares of the corpus, 0 makes all sources equal."""
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, size: float = 1.0) -> DataFrame:
    """(source, rate): mean copies per document, so that the mix has ``size`` times the
    documents of the corpus and each source its share of the weights.

    Sources without a positive weight get no copies. Weights of sources that have no
    documents count for nothing. A null source is a source of its own.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents"))
    wanted = (weights.where("weight > 0").groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight")))
    known = counts.join(wanted, F.col("source").eqNullSafe(F.col("named")), "left").na.fill(0.0, ["weight"])
    totals = known.agg(F.sum("documents").alias("all_documents"), F.sum("weight").alias("all_weights"))
    return (known.join(F.broadcast(totals))  # one row
            .where("weight > 0")
            .select("source", (F.lit(size) * F.col("all_documents") * F.col("weight")
                               / F.col("all_weights") / F.col("documents")).alias("rate")))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """(source, least, steps): the distribution function of each source's Poisson count.

    ``steps`` holds P(count <= k) for k from ``least``, over twelve deviations and more
    on both sides of the mean; what lies outside has a probability below 1e-15.
    """
    spread = 12 * F.sqrt("rate") + 20
    ks = rates.select("source", "rate", F.greatest(F.lit(0), F.floor(F.col("rate") - spread)).alias("least"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("rate") + spread))).alias("k"))
    upto = Window.partitionBy("source", "rate").orderBy("k")
    log_factorial = F.sum(F.log(F.greatest(F.col("k"), F.lit(1)))).over(upto)
    chance = F.exp(F.col("k") * F.log("rate") - F.col("rate") - log_factorial)
    return (ks.withColumn("chance", chance).where("k >= least")
            .withColumn("below", F.sum("chance").over(upto))
            .groupBy("source", "least")
            .agg(F.array_sort(F.collect_list("below")).alias("steps")))


def mix_sources(docs: DataFrame, weights: DataFrame, size: float = 1.0, seed: int = 7) -> DataFrame:
    """The mix: ``docs`` with each row repeated by its Poisson count, in a random global order.

    ``docs`` needs doc_id, text and source; all its columns are returned unchanged. The
    draw depends on the seed, doc_id and text, so repeated rows are drawn alike. An
    empty table gives an empty mix.
    """
    steps = poisson_steps(repetition_rates(docs, weights, size)).withColumnRenamed("source", "named")
    if steps.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    identity = F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("row.text"))
    drawn = docs.select(F.struct("*").alias("row")).withColumn("draw", identity)
    uniform = F.shiftrightunsigned("draw", 11) * F.lit(2.0 ** -53)
    copies = F.col("least") + F.size(F.filter("steps", lambda step: step <= F.col("uniform")))
    return (drawn.withColumn("uniform", uniform)
            .join(steps, F.col("row.source").eqNullSafe(F.col("named")))
            .withColumn("copies", copies).where("copies > 0")
            .select("row", "draw", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
            .withColumn("place", F.xxhash64("draw", "copy"))
            .repartition("place").sortWithinPartitions("place")
            .select("row.*"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents mixed so that each source weighs the square root of its size."""
    docs = load(spark, base_dir, "documents")
    return mix_sources(docs, tempered_weights(docs))
