"""Quality rules: how far a document's characters and words diverge from its language."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyspark.llm.tables import WORD, read_table, stored
from tallyspark.operators.sizing import broadcast_if_small

#: Words in a repeated window (a power of two), and the share of such words (in hundredths) that fails a text.
WINDOW, MOST_REPEATED = 8, 30
LEAST_WORDS = 20
#: Most frequent words of a language that make up its word histogram.
COMMON_WORDS = 32
#: Jensen-Shannon distances (0 to 1) beyond which a document is rejected, each with the
#: number of words from which the histogram is long enough to be judged.
MOST_CLASS_DISTANCE, CLASS_LEAST_WORDS = 0.15, 40
MOST_WORD_DISTANCE, WORD_LEAST_WORDS = 0.32, 100


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def with_windows(rows: DataFrame) -> DataFrame:
    """Adds ``windows``, a hash of every run of ``WINDOW`` words in the array ``words``.

    Hashes of runs twice as long come from pairs of shorter ones.  Every step is a column of
    its own, so Spark computes it once.
    """
    rows, width = rows.withColumn("windows", F.transform("words", lambda w: F.xxhash64(w))), 1
    while width < WINDOW:
        later = F.slice("windows", width + 1, F.size("windows"))
        rows = rows.withColumn("windows", F.zip_with("windows", later, lambda x, y: F.xxhash64(x, y)))
        width *= 2
    whole = F.greatest(F.lit(0), F.size("words") - WINDOW + 1)
    return rows.withColumn("windows", F.slice("windows", 1, whole))


def repeated_words(windows: Column) -> Column:
    """Number of words that lie in a window found twice or more in the array."""

    def positions(ranked: Column) -> Column:
        twin = lambda at, x: F.coalesce(F.get(ranked, at)["window"] == x["window"], F.lit(False))
        found = F.filter(ranked, lambda x, i: twin(i - 1, x) | twin(i + 1, x))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    ranked = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    step = lambda acc, at: F.struct((acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n"), at.alias("last"))
    covered = let(ranked, lambda r: F.aggregate(positions(r), start, step, lambda acc: acc["n"]))
    unique = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(unique, F.lit(0)).otherwise(covered).cast("long")


def term(p: Column, q: Column) -> Column:
    """What a bin with the shares ``p`` and ``q`` adds to twice the Jensen-Shannon divergence."""
    half = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))
    return half(p, q) + half(q, p)


def distance(terms: Column) -> Column:
    return F.sqrt(F.greatest(F.lit(0.0), terms / 2))


def usual_words(docs: DataFrame) -> DataFrame:
    """(lang, word, usual): each language's most frequent words and their shares of all its words."""
    found = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    counted = stored(found.groupBy("lang", "word").count(), "words")
    ranked = counted.withColumn("place", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("count"), "word")))
    totals = counted.groupBy("lang").agg(F.sum("count").alias("all_words"))
    common = ranked.where(F.col("place") <= COMMON_WORDS).join(totals, "lang")
    return stored(common.select("lang", "word", (F.col("count") / F.col("all_words")).alias("usual")), "usual_words")


def measured(docs: DataFrame, usual: DataFrame) -> DataFrame:
    """Per document: its counts, characters in each class, and those of its words that are usual."""
    text = F.coalesce("text", F.lit(""))
    without = lambda c, pattern: F.regexp_replace(c, pattern, "")
    common = broadcast_if_small(usual.groupBy("lang").agg(F.collect_set("word").alias("common")))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text")).join(common, "lang", "left")
    return (
        with_windows(rows.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))))
        .withColumn("no_letters", without(F.col("text"), r"[\p{L}\p{M}]+"))
        .withColumn("no_space", without(F.col("no_letters"), r"[\x20\x09-\x0D]+"))
        .withColumn("no_symbols", without(F.col("no_space"), r"[#*$%&|<>]+"))
        .withColumn("no_digits", without(F.col("no_symbols"), r"\p{N}+"))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .select(
            "doc_id",
            "lang",
            F.monotonically_increasing_id().alias("row"),
            F.filter("words", lambda w: F.array_contains("common", w)).alias("common_words"),
            F.size("words").cast("long").alias("n_words"),
            (F.length("text") - F.length("no_letters") + F.length("no_space")).cast("long").alias("word_chars"),
            (F.length("no_space") - F.length("no_symbols")).cast("long").alias("n_symbols"),
            repeated_words(F.col("windows")).alias("n_repeat_words"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.array(
                F.length("text") - F.length("no_letters"),
                F.length("no_letters") - F.length("no_space"),
                F.length("no_space") - F.length("no_symbols"),
                F.length("no_symbols") - F.length("no_digits"),
                F.length("no_digits"),
            ).alias("classes"),
        )
    )


def class_distances(measures: DataFrame) -> DataFrame:
    """Adds ``class_distance``: character classes against the median document of the language."""
    all_chars = sum((F.get("classes", F.lit(i)) for i in range(1, 5)), F.get("classes", F.lit(0)))
    shares = [F.coalesce(F.try_divide(F.get("classes", F.lit(i)), all_chars), F.lit(0.0)) for i in range(5)]
    rows = measures.select("*", *[c.alias(f"share{i}") for i, c in enumerate(shares)]).drop("classes", "common_words")
    medians = rows.groupBy("lang").agg(*[F.percentile_approx(f"share{i}", 0.5, 1000).alias(f"usual{i}") for i in range(5)])
    whole = sum((F.col(f"usual{i}") for i in range(1, 5)), F.col("usual0"))
    usual = stored(medians.select("lang", *[F.coalesce(F.try_divide(f"usual{i}", whole), F.lit(0.0)).alias(f"usual{i}") for i in range(5)]), "usual_characters")
    terms = sum((term(F.col(f"share{i}"), F.col(f"usual{i}")) for i in range(1, 5)), term(F.col("share0"), F.col("usual0")))
    return rows.join(usual, "lang").withColumn("class_distance", distance(terms)).drop(
        *[f"share{i}" for i in range(5)], *[f"usual{i}" for i in range(5)]
    )


def word_distances(measures: DataFrame, usual: DataFrame) -> DataFrame:
    """(row, word_distance): the language's most frequent words against all its documents."""
    common = measures.select("row", "lang", "n_words", F.explode("common_words").alias("word"))
    here = (
        common.join(usual, ["lang", "word"])
        .groupBy("row", "n_words", "lang", "word", "usual")
        .count()
        .withColumn("share", F.col("count") / F.col("n_words"))
        .groupBy("row")
        .agg(
            F.sum("share").alias("common"),
            F.sum("usual").alias("usual_here"),
            F.sum(term(F.col("share"), F.col("usual"))).alias("terms"),
        )
    )
    # A common word that the text lacks adds its usual share; all other words are one bin.
    rest = lambda c: F.greatest(F.lit(0.0), 1 - F.coalesce(c, F.lit(0.0)))
    return (
        measures.select("row", "lang")
        .join(usual.groupBy("lang").agg(F.sum("usual").alias("all_usual")), "lang", "left")
        .join(here, "row", "left")
        .select(
            "row",
            distance(
                F.coalesce("terms", F.lit(0.0))
                + F.coalesce("all_usual", F.lit(0.0))
                - F.coalesce("usual_here", F.lit(0.0))
                + term(rest(F.col("common")), rest(F.col("all_usual")))
            ).alias("word_distance"),
        )
    )


def quality_rules(docs: DataFrame) -> DataFrame:
    """Counts per document and whether the document is kept.

    A document fails outright with fewer than ``LEAST_WORDS`` words, or when over
    ``MOST_REPEATED`` percent of its words lie in repeated windows.  Every other document is
    compared with its language: the shares of letters, white space, symbols, digits and other
    characters, and those of the language's most frequent words.  It is rejected when a
    Jensen-Shannon distance exceeds its limit, provided that the text is long enough for it.
    The references cover all documents.

    Null and empty texts have no words and fail.  Null languages form a language of their
    own.  Repeated rows are judged alike.  Other columns are ignored, and an empty table gives
    an empty result.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, class_distance, word_distance.
    """
    usual = usual_words(docs)
    measures = stored(measured(docs, usual), "text_measures")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    far = ((F.col("n_words") >= CLASS_LEAST_WORDS) & (F.col("class_distance") > MOST_CLASS_DISTANCE)) | (
        (F.col("n_words") >= WORD_LEAST_WORDS) & (F.col("word_distance") > MOST_WORD_DISTANCE)
    )
    return (
        class_distances(measures)
        .join(word_distances(measures, usual), "row")
        .withColumn("base_failed", failed)
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            (~F.col("base_failed") & ~far).alias("kept"),
            "class_distance",
            "word_distance",
        )
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the quality rules reject."""
    rejected = stored(quality_rules(docs).where("not kept").select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules over all documents."""
    return quality_rules(read_table(spark, data_dir, "documents"))
