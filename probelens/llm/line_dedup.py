"""Delete later copies of passages that repeat line by line across documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probelens.llm.storage import cut
from probelens.llm.text import SPACE, word_count

#: A repeated run of lines counts as a passage from this many words on.
MIN_WORDS = 30


def line_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line that holds words, with names for the runs it starts and ends.

    Every line starts a suffix of its document's line sequence. Prefix doubling
    names the first 1, 2, 4, ... lines of all suffixes: the name of 2k lines is
    the hash of the names of two runs of k lines. Suffixes with equal names
    share a prefix of that length. ``heads`` holds the names of the runs
    that start at the line, ``tails`` those of the runs that end at it.
    A run up to ``min_words`` words has at most as many lines, which bounds the
    number of doublings.
    """
    lines = (docs
             .select("doc_id", F.xxhash64("text").alias("key"),
                     F.posexplode(F.split("text", "\n")).alias("line", "__text"))
             .withColumn("__text", F.trim("__text", F.lit(SPACE)))
             .where(F.col("__text") != "")
             .select("doc_id", "key", "line", word_count(F.col("__text")).alias("words"),
                     F.xxhash64("__text").alias("run0"))
             .distinct())  # rows repeated in full count as one document
    in_doc = Window.partitionBy("doc_id", "key").orderBy("line")
    levels = max(min_words - 1, 1).bit_length()
    for k in range(1, levels):
        half = f"run{k - 1}"
        lines = lines.withColumn(
            f"run{k}", F.xxhash64(half, F.lead(half, 1 << (k - 1)).over(in_doc)))
    runs = [f"run{k}" for k in range(levels)]
    return (lines
            .withColumn("heads", F.array(*runs))
            .withColumn("tails", F.array(*(F.lag(r, (1 << k) - 1).over(in_doc)
                                           for k, r in enumerate(runs))))
            .withColumn("end", F.sum("words").over(in_doc))
            .withColumn("start", F.col("end") - F.col("words"))
            .drop(*runs))


def passage_windows(suffixes: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of at least ``min_words`` words that start or end at each line.

    Returns ``doc_id``, ``key``, ``first`` and ``last`` line and ``name``, which is equal
    for runs of equal lines. A run of m lines is covered by two runs of 2^k
    lines, one from its start and one to its end, so the two names of prefix
    doubling identify it. The lines of a maximal repeated run are exactly those
    of the windows inside it.
    """
    doc = Window.partitionBy("doc_id", "key")
    ahead = doc.orderBy("start").rangeBetween(0, min_words - 1)
    behind = doc.orderBy("end").rangeBetween(-(min_words - 1), 0)

    def window(frame, first, last, head, tail):
        return F.struct(F.count(F.lit(1)).over(frame).alias("lines"),
                        F.sum("words").over(frame).alias("words"),
                        first.alias("first"), last.alias("last"),
                        head.alias("head"), tail.alias("tail"))

    windows = (suffixes
               .withColumn("ahead", window(ahead, F.col("line"), F.last("line").over(ahead),
                                           F.col("heads"), F.last("tails").over(ahead)))
               .withColumn("behind", window(behind, F.first("line").over(behind), F.col("line"),
                                            F.first("heads").over(behind), F.col("tails")))
               .select("doc_id", "key", F.inline(F.array("ahead", "behind"))))
    k = F.floor(F.log2("lines")).cast("int")
    return (windows.where(F.col("words") >= min_words)
            .select("doc_id", "key", "first", "last",
                    F.xxhash64("lines", F.get("head", k), F.get("tail", k)).alias("name")))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete from ``text`` every later copy of a repeated run of lines.

    A run is a passage if it has at least ``min_words`` words. The copy in the
    document with the smallest id (within a document, the first) stays. Returns
    the columns of ``docs`` with the remaining text, ``n_lines`` and
    ``n_removed``; columns of those two names are replaced.

    Lines are compared without surrounding white space; blank lines neither
    break a run nor are they deleted. Null text stays null and has no lines. Rows
    that share an id but not the text are documents of their own; rows that share
    both are treated alike. Rows with a null id count as the earliest copies
    and are never changed. An empty table gives an empty result.

    Runs with equal names form an interval of the suffix array: the suffixes
    that share this prefix. Only the first position of an interval is gathered,
    by a sum that starts before the shuffle, so frequent passages are no burden.
    """
    docs = docs.drop("n_lines", "n_removed")
    windows = cut(passage_windows(line_suffixes(docs, min_words), min_words))
    place = F.struct("doc_id", "key", "first")
    intervals = (windows.groupBy("name")
                 .agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
                 .where(F.col("origin") != F.col("latest")).drop("latest"))
    later = (windows.join(intervals, "name")
             .where(~F.col("origin").eqNullSafe(place))
             .select("doc_id", "key", F.explode(F.sequence("first", "last")).alias("line"))
             .distinct()
             .groupBy("doc_id").agg(F.collect_list(F.struct("key", "line")).alias("__later")))
    own = F.transform(F.filter("__later", lambda x: x["key"] == F.xxhash64("text")),
                      lambda x: x["line"])
    lines = F.split("text", "\n")
    return (docs.join(later, "doc_id", "left")
            .withColumn("__lines", lines)
            .withColumn("n_lines", F.coalesce(F.size("__lines"), F.lit(0)))
            .withColumn("__blank", F.transform("__lines", lambda x: F.trim(x, F.lit(SPACE)) == ""))
            .withColumn("__cut", F.filter(F.coalesce(own, F.array().cast("array<int>")),
                                          lambda i: ~F.get("__blank", i)))
            .withColumn("n_removed", F.size("__cut"))
            .withColumn("__kept", F.when(F.col("n_removed") > 0, F.array_except(
                F.sequence(F.lit(0), F.col("n_lines") - 1), "__cut")))
            .withColumn("text", F.when(F.col("n_removed") == 0, F.col("text")).otherwise(
                F.array_join(F.transform("__kept", lambda i: F.get("__lines", i)), "\n")))
            .select(*docs.columns, "n_lines", "n_removed"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of repeated passages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)
