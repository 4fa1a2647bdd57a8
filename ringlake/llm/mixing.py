"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm import common

TEMPERATURE = 0.7
SEED = 17

# exp(-rate) stays a normal number up to here; larger rates are sums of smaller ones.
LARGEST_RATE = 500.0


def repetition_rates(docs: DataFrame, source: str = "source", text: str = "text",
                     weights: dict[str | None, float] | None = None, temperature: float = TEMPERATURE) -> DataFrame:
    """(source, rate): how often a document of each source is to occur on average in a mix of the corpus's size.

    weights are the shares of bytes wanted of each source; a source without a
    weight does not occur.  Without weights, a source's share is its size to the
    power of temperature: 1 keeps the corpus as it is, 0 makes sources equal.
    """
    sizes = common.saved(docs.groupBy(F.col(source).alias("source"))
                         .agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("double").alias("size")), "source-sizes")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        wanted = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        weighted = sizes.join(wanted.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    total = weighted.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    rate = F.col("weight") / F.lit(total["weight"]) * F.lit(total["size"]) / F.col("size")
    return common.saved(weighted.select("source", rate.alias("rate")), "source-rates")


def poisson_count(rate: Column, seed: int, *key: Column) -> Column:
    """A Poisson number with mean rate that depends only on the seed and the key, by inverting the distribution."""
    parts = F.greatest(F.ceil(rate / LARGEST_RATE), F.lit(1)).cast("int")
    mean = rate / parts

    def one(total: Column, part: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), part, *key), 11) + F.lit(0.5)) / F.lit(2.0**53)
        start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("below"), F.lit(0).alias("n"))

        def step(state: Column, k: Column) -> Column:
            p = state["p"] * mean / k
            return F.struct(p.alias("p"), (state["below"] + p).alias("below"),
                            F.when(uniform > state["below"], k).otherwise(state["n"]).alias("n"))

        # Beyond this count the probability is below the resolution of the uniform number.
        most = F.ceil(mean + 10 * F.sqrt(mean) + 30).cast("int")
        return total + F.aggregate(F.sequence(F.lit(1), most), start, step, lambda state: state["n"])

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), one)


def mix(docs: DataFrame, rates: DataFrame, id_column: str = "doc_id", source: str = "source",
        seed: int = SEED) -> DataFrame:
    """docs repeated by a Poisson count of mean rate each, in a global random order, with the column copy (from 1).

    The same seed gives the same copies and order however the input is split.
    Documents whose source has no rate, and those that draw zero, do not occur.
    Null is a source like any other.  A column named copy is replaced.
    """
    rated = docs.drop("copy").join(rates.select(F.col("source").alias("_rated"), F.col("rate").alias("_rate")),
                                   F.col(source).eqNullSafe(F.col("_rated")))
    count = poisson_count(F.col("_rate"), seed, F.col(id_column))
    copies = (rated.withColumn("_count", count).where("_count > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_count"))))
              .withColumn("_place", F.xxhash64(F.lit(seed), F.col(id_column), F.col("copy"))))
    return copies.repartition("_place").sortWithinPartitions("_place").drop("_rated", "_rate", "_count", "_place")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed so that small sources weigh more: each source's share is its size to the power 0.7."""
    docs = common.table(spark, data_dir, "documents")
    return mix(docs, repetition_rates(docs))
