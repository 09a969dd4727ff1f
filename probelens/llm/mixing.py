"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probelens.llm.storage import set_aside
from probelens.llm.text import word_count

#: Weights given to the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a multiple of the words of all documents.
VOLUME = 1.5
#: A source gives at most this many times its own words.
MAX_REPEATS = 2
#: Documents of one source and size are counted in so many parts, so that no
#: task has to number all of them.
PARTS = 256
#: Documents of at least this share of their source's target are drawn first.
LONG_SHARE = 0.1

ADDED = ("size", "source_size", "target", "copies")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   volume: float = VOLUME, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``, the words that the mix takes from each source.

    ``sources`` has one row per source: ``source`` and ``source_size``. Sources
    take the weights in the order of their names by code point, null last. Each
    gets its weighted share of the volume up to ``max_repeats`` times its size;
    what is above goes to the others by weight, until none is above.

    Sorted by limit per weight, the common level of the sources below their
    limit is the largest of the levels that follow from filling the first k
    sources, so two running sums replace the repeated sharing.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    table = F.array(*(F.lit(float(w)) for w in weights))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    fill = Window.orderBy(F.col("__limit") / F.col("__weight"), F.col("source").isNull(), "source")
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) * F.lit(float(volume))
              - F.coalesce(F.sum("__limit").over(earlier), F.lit(0.0)))
             / F.sum("__weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    return (sources
            .withColumn("__weight", F.get(table, (F.row_number().over(order) - 1) % len(weights)))
            .withColumn("__limit", limit)
            .withColumn("__level", level)
            .withColumn("__level", F.max("__level").over(everything))
            .withColumn("target", F.least("__limit", F.col("__level") * F.col("__weight")))
            .drop("__weight", "__limit", "__level"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME,
                max_repeats: int = MAX_REPEATS, seed: int = 7,
                size: Column | None = None) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns every row and column of ``docs`` with ``size`` (its words, or the
    given expression), ``source_size``, ``target`` (words the mix takes from
    its source) and ``copies``. Columns of those names in ``docs`` are replaced.

    Within a source every document has the same expected copies, target /
    source_size. Their running sum, from the longest document to the shortest,
    plus one random offset per source crosses as many whole numbers at a
    document as the mix takes copies of it. Documents of at least ``LONG_SHARE``
    of the target come first; what they take too much or too little is shared by
    the expected copies of the others, so that one very long document does not
    move its source away from the target. The offset follows from ``seed`` and
    the source's name, so a rerun gives the same mix.

    The running sum is counted in parts (source, size and a hash of the id), so
    that a source or size that holds a large share of all rows is spread over
    many tasks. Null text has size 0; a null source is a source of its own; an
    empty table gives an empty result; repeated rows are sampled one by one.
    """
    rows = (docs.drop(*ADDED)
            .withColumn("size", word_count(F.col("text")) if size is None else size)
            .withColumn("__source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
            .withColumn("__part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")))
    parts = rows.groupBy("__source", "size", "__part").agg(
        F.count(F.lit(1)).alias("__rows"), F.first("source").alias("source"))
    sizes = parts.groupBy("__source", "size").agg(
        F.sum("__rows").alias("__rows"), F.first("source").alias("source"))
    targets = source_targets(
        sizes.groupBy("__source").agg(F.first("source").alias("source"),
                                      F.sum(F.col("size") * F.col("__rows")).alias("source_size")),
        weights, volume, max_repeats).drop("source")

    offset = F.pmod(F.xxhash64(F.lit(seed), "__source"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def before(window):
        above = F.sum("__rows").over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(above, F.lit(0))

    def crossed(start, rows_, rate):
        return F.floor((start + rows_) * rate + offset) - F.floor(start * rate + offset)

    source = Window.partitionBy("__source")
    words_of_long = F.when(F.col("__long"), F.col("size") * F.col("__rows")).otherwise(0)
    taken_of_long = F.when(F.col("__long"), F.col("size") * crossed(
        F.col("__longer"), F.col("__rows"), F.col("__rate"))).otherwise(0)
    rest = F.col("source_size") - F.sum(words_of_long).over(source)
    rest_rate = F.when(rest > 0, F.greatest(F.lit(0.0), F.least(
        F.lit(float(max_repeats)),
        (F.col("target") - F.sum(taken_of_long).over(source)) / rest))).otherwise(0.0)
    rates = (sizes.join(targets, "__source")
             .withColumn("__longer", before(source.orderBy(F.desc("size"))))
             .withColumn("__long", F.col("size") >= F.col("target") * LONG_SHARE)
             .withColumn("__rate", F.when(F.col("source_size") > 0,
                                          F.col("target") / F.col("source_size")).otherwise(0.0))
             .withColumn("__rate", F.when(F.col("__long"), F.col("__rate")).otherwise(rest_rate))
             .drop("__rows", "source", "__long"))
    in_size = Window.partitionBy("__source", "size").orderBy("__part")
    starts = (parts.withColumn("__earlier", before(in_size)).drop("__rows", "source")
              .join(rates, ["__source", "size"])
              .withColumn("__start", F.col("__longer") + F.col("__earlier"))
              .drop("__longer", "__earlier"))
    keys = ["__source", "size", "__part"]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id"))
    copies = crossed(F.col("__start") + F.col("__rank") - 1, 1, F.col("__rate"))
    return (rows.withColumn("__rank", rank).join(starts, keys)
            .withColumn("copies", copies.cast("int"))
            .select(*docs.drop(*ADDED).columns, *ADDED))


def sampled_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it, with its own columns."""
    docs, restore = set_aside(docs, ADDED)
    mixed = mix_sources(docs, **options).where(F.col("copies") > 0)
    return restore(mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
