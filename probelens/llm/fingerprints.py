"""Threshold-scaled sketches of documents, and how alike two of them are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probelens.llm.storage import cut
from probelens.llm.text import shingle_hashes

SHINGLE_WORDS = 5
#: One shingle hash in so many lies below the threshold.
SCALE = 8
#: A text with fewer hashes below the threshold keeps its smallest ones up to this many.
FLOOR = 16

_LOWEST = -(1 << 63)


def with_sketch(df: DataFrame, text: Column, name: str, shingle_words: int = SHINGLE_WORDS,
                scale: int = SCALE, floor: int = FLOOR) -> DataFrame:
    """Add ``name``: the sorted shingle hashes of ``text`` below a fixed threshold.

    As the threshold is the same for all texts, the sketch of a union is the
    union of the sketches, and long and short texts can be compared. So that
    short texts have something to compare, each keeps at least its ``floor``
    smallest hashes. Null and empty texts have an empty sketch.
    """
    threshold = _LOWEST + (1 << 64) // scale
    df = df.withColumn("__hashes", shingle_hashes(text, shingle_words))
    below = F.array_sort(F.filter("__hashes", lambda h: h < F.lit(threshold)))
    least = F.slice(F.array_sort("__hashes"), 1, floor)
    return (df.withColumn("__below", below)
            .withColumn(name, F.when(F.size("__below") >= floor, F.col("__below")).otherwise(least))
            .drop("__hashes", "__below"))


def _range_end(sketch: Column, scale: int, floor: int) -> Column:
    """Up to this hash the sketch holds every hash of its text."""
    last = F.element_at(sketch, -1)
    threshold = F.lit(_LOWEST + (1 << 64) // scale)
    return F.when(F.size(sketch) < floor, F.lit((1 << 63) - 1)).otherwise(
        F.greatest(last, threshold))


def _in_common_range(a: Column, b: Column, scale: int, floor: int) -> tuple[Column, Column, Column]:
    """Sizes of both sketches and of what they share, up to the hash both cover."""
    end = F.least(_range_end(a, scale, floor), _range_end(b, scale, floor))
    return tuple(F.size(F.filter(x, lambda h: h <= end)) for x in (a, b, F.array_intersect(a, b)))


def resemblance(a: Column, b: Column, scale: int = SCALE, floor: int = FLOOR) -> Column:
    """Estimated Jaccard similarity of two texts, 0 to 1; 1 for two without words."""
    in_a, in_b, in_both = _in_common_range(a, b, scale, floor)
    union = in_a + in_b - in_both
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when(union == 0, 0.0).otherwise(
        in_both / union)


def containment(a: Column, b: Column, scale: int = SCALE, floor: int = FLOOR) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1."""
    in_a, _, in_both = _in_common_range(a, b, scale, floor)
    return F.when(F.size(a) == 0, 1.0).when(in_a == 0, 0.0).otherwise(in_both / in_a)


def as_text(sketch: Column) -> Column:
    """The sketch as one string, 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def predecessors(keys: DataFrame) -> DataFrame:
    """Add ``previous`` (a struct of all columns): the row before, for the first row the last.

    Rows are ordered by their columns. The order comes from a distributed sort
    whose result is kept, so that no task sees more than its part of the table;
    only the last row of each part is passed on.
    """
    row = F.struct(*keys.columns)
    ordered = cut(keys.distinct().orderBy(*keys.columns)
                  .withColumn("__place", F.monotonically_increasing_id())
                  .withColumn("__part", F.shiftright("__place", 33)))
    last = F.max(F.struct("__place", row.alias("row")))
    parts = ordered.groupBy("__part").agg(last.alias("last"))
    by_part, everything = Window.orderBy("__part"), Window.partitionBy(F.lit(0))
    before = parts.select("__part", F.coalesce(
        F.lag("last").over(by_part), F.max("last").over(everything))["row"].alias("__before"))
    in_part = Window.partitionBy("__part").orderBy("__place")
    return (ordered.withColumn("__lag", F.lag(row).over(in_part))
            .join(F.broadcast(before), "__part")
            .select(*keys.columns, F.coalesce("__lag", "__before").alias("previous")))


def edited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with a quarter replaced.

    The last quarter of a text gives way to the start of the next document by
    id (after the last: the first). ``near_edited`` is the likeness of a document
    and its edited text, ``near_next`` that of a document and the next.
    Null text counts as empty. Rows equal in id and text have the same next
    document; rows that only share an id follow each other.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = (spark.read.parquet(f"{tables_dir}/documents.parquet")
            .select("doc_id", text.alias("text"))
            .withColumn("key", F.xxhash64("doc_id", "text"))
            .withColumn("id", F.coalesce("doc_id", F.lit(_LOWEST))))
    n_chars = F.char_length("text").cast("long")
    order = predecessors(docs.select("id", "key", n_chars.alias("n_chars")))
    # Both joins below use the same columns of this table, so its texts are shuffled once.
    sketched = (with_sketch(docs.select("id", "key", "text"), F.col("text"), "sketch")
                .repartition("id", "key"))
    gives = (sketched.join(order.select("id", "key", "previous"), ["id", "key"])
             .dropDuplicates(["id", "key"])
             .select(F.col("previous.id").alias("id"),
                     F.col("previous.key").alias("key"),
                     F.left("text", F.floor(F.col("previous.n_chars") / 4).cast("int")).alias("start"),
                     F.col("sketch").alias("next_sketch")))
    cut_at = (n_chars - F.floor(n_chars / 4)).cast("int")
    edited = (sketched.join(gives, ["id", "key"])
              .withColumn("edited", F.concat(F.left("text", cut_at), "start")))
    return with_sketch(edited, F.col("edited"), "edited_sketch").select(
        F.nullif("id", F.lit(_LOWEST)).alias("doc_id"), n_chars.alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
