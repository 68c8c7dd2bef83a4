"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyspark.llm.tables import WORD, read_table, stored
from tallyspark.operators.sizing import broadcast_if_small

WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a share of all words, and how often a source may be repeated.
SHARE, MOST_REPEATS = 1.5, 2.0
#: Blocks per source and size class within which documents are numbered.
BLOCKS = 64


def origin() -> Column:
    """A document's source as a text that is never null and sorts a missing source last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def size() -> Column:
    """Words of a document."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS
) -> DataFrame:
    """Target words of each source, for rows (origin, source_size), one per source.

    Sources take the weights in turn, in the order of ``origin``.  Together they get ``share`` of all words,
    no source more than ``most`` times its size.  What a full source leaves goes to the
    others by weight: sorted by size over weight, the full ones come first.
    """
    everything, before = W.partitionBy(), W.orderBy("fills_at", "origin").rowsBetween(W.unboundedPreceding, -1)
    turn = F.pmod(F.row_number().over(W.orderBy("origin")) - 1, F.lit(len(weights)))
    rows = (
        sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("weights", F.sum("weight").over(everything))
    )
    left = F.col("words") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    left_weight = F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("full", F.col("most") * left_weight <= F.col("weight") * left)
    taken = lambda c: F.coalesce(F.sum(F.when(F.col("full"), F.col(c))).over(everything), F.lit(0.0))
    level = F.try_divide(F.col("words") - taken("most"), F.col("weights") - taken("weight"))
    return rows.select(
        "origin",
        "source_size",
        F.when(F.col("full"), F.col("most")).otherwise(F.least("most", F.col("weight") * level)).alias("target"),
    )


def copies(place: Column, most: float, seed: int) -> Column:
    """Whole numbers that the stretch of the document at ``place`` (1, 2, ...) of its source crosses."""
    rate = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(most)))
    offset = F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return F.floor(offset + rate * place) - F.floor(offset + rate * (place - 1))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """How many copies of each document the mix takes.

    Every document of a source is expected ``target / source_size`` times.  The expected
    copies are summed up along the source, from short to long documents, a random offset is
    added, and a document is taken once for each whole number that its stretch crosses.  The
    order by length keeps the words taken within about one document of the target.  The
    offset depends on ``seed`` and the source alone, so reruns agree.

    The running sum has two levels: documents are numbered within (source, size class,
    block), and blocks are added up from their counts, so no task holds a whole source.

    Null texts have size 0.  Null sources form one source, the last.  Repeated rows count as
    documents of their own.  Other columns are ignored.  Empty tables give an empty result.

    Returns doc_id, source, size, source_size, target, copies, taken (copies x size).
    """
    sized = stored(
        docs.select(
            "doc_id",
            origin().alias("origin"),
            size().alias("size"),
        ),
        "sizes",
    )
    keyed = sized.select(
        "*",
        F.floor(F.log1p("size") * 50).alias("size_class"),
        F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).alias("block"),
    )
    block = ["origin", "size_class", "block"]
    blocks = stored(keyed.groupBy(block).agg(F.count("*").alias("n"), F.sum("size").alias("words")), "size_blocks")
    targets = source_targets(blocks.groupBy("origin").agg(F.sum("words").alias("source_size")), weights, share, most)
    earlier = W.partitionBy("origin").orderBy("size_class", "block").rowsBetween(W.unboundedPreceding, -1)
    starts = blocks.select(*block, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")).join(targets, "origin")

    place = F.col("start") + F.row_number().over(W.partitionBy(block).orderBy("size", "doc_id"))
    return (
        keyed.join(starts, block)
        .withColumn("place", place)
        .withColumn("copies", copies(F.col("place"), most, seed))
        .select(
            "doc_id",
            F.when(F.col("origin").startswith("0"), F.substring("origin", 2, 1 << 30)).alias("source"),
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def file_runs(docs: DataFrame) -> DataFrame:
    """Rows and words of each source in each file that ``docs`` is read from, and where the source starts there."""
    rows = docs.select("_metadata.file_path", "_metadata.row_index", origin().alias("origin"), size().alias("size"))
    return rows.groupBy("file_path", "origin").agg(
        F.count("*").alias("n"), F.sum("size").alias("words"), F.min("row_index").alias("first"), F.max("row_index").alias("last")
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as systematic sampling along its source takes it.

    Sources are walked through file by file.  Where every source's rows lie together in each
    file, a row's place in its source follows from its place in the file and one number for
    each file and source, so texts are not moved.  Other rows are first stored that way.

    Odd rows are treated as in ``mix_sources``; repeated rows have places of their own.
    """
    try:
        runs = stored(file_runs(docs), "runs")
        together = runs.where("last - first + 1 <> n").isEmpty()
    except AnalysisException:  # these rows are not read from files
        together = False
    if not together:
        docs = stored(docs.sortWithinPartitions("source"), "by_source")
        runs = stored(file_runs(docs), "runs")
    targets = source_targets(runs.groupBy("origin").agg(F.sum("words").alias("source_size")), weights, share, most)
    earlier = W.partitionBy("origin").orderBy("file_path").rowsBetween(W.unboundedPreceding, -1)
    starts = runs.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).join(targets, "origin")
    starts = starts.select("file_path", "origin", "start", "source_size", "target")
    rows = docs.select(F.struct(*docs.columns).alias("document"), "_metadata.file_path", "_metadata.row_index", origin().alias("origin"))
    return (
        rows.join(broadcast_if_small(starts), ["file_path", "origin"])
        .withColumn("copies", copies(F.col("start") + F.col("row_index"), most, seed))
        .where("copies > 0")
        .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("document.*")
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when sources weigh 3, 1, 2 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
