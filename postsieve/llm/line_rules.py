"""Quality rules that clean a text line by line before they judge it.

A line goes if it has no sentence end, is littered with marks, looks like a
menu or table row, or is a stock phrase of web pages with little else. Lines
wrapped at a fixed width share the sentence ends of their paragraph. A document is
rejected if too little of it is left, or if the text as a whole is too short
or mostly repeats itself. Everything is built from SQL functions, each linear
in the text, so no row leaves the JVM and no shuffle is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.operators.fence import fence

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 40
MAX_MARKS_PERCENT = 7
SHORT_LINE_CHARS = 100
MAX_STOCK_PERCENT = 10

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Marks that end sentences, and the letters of Thai and Lao, which are written without such marks.
SENTENCE_END = r"[.!?…:;。！？।؟۔։።။។།\p{IsThai}\p{IsLao}]"
# A newline that ends a paragraph: not one after a wide line without a sentence end, with text right behind it.
PARAGRAPH_END = r"\n(?:(?![^\x20\x09-\x0D])|(?<![^\n]{39}[^\n.!?…:;。！？।؟۔։።။།]\n))"
MARKS = r"[#*$%&|<>!?=~^_{}\[\]\\]"
SEPARATORS = r"[|»›•·>/→]"

# Phrases of page furniture and legal notices, in lower case.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "enable javascript", "javascript is disabled",
    "privacy policy", "terms of service", "terms of use", "subscribe to our newsletter", "sign up for our",
    "click here to", "read more", "share on facebook", "share this article", "follow us on", "skip to content",
    "back to top", "page not found", "lorem ipsum", "powered by", "licensed under", "released under the",
)


def _tail(array: Column, skip: int) -> Column:
    """The array without its first ``skip`` elements."""
    return F.slice(array, skip + 1, F.greatest(F.size(array) - skip, F.lit(0)))


def line_passes(line: Column) -> Column:
    """Whether a line, taken from a paragraph with a sentence end, reads like prose.

    A stock phrase speaks against a short line, and against a longer one only
    if such phrases make up more than ``MAX_STOCK_PERCENT`` of it.
    """
    n_chars = F.length(line)
    stock = F.exists(F.array(F.lower(line)), lambda lower: reduce(
        Column.__or__, (F.contains(lower, F.lit(phrase)) for phrase in BOILERPLATE)) & (
            (F.length(lower) <= SHORT_LINE_CHARS)
            | (100 * F.length(F.regexp_replace(lower, "|".join(BOILERPLATE), "")) < (100 - MAX_STOCK_PERCENT) * F.length(lower))))
    return ((100 * F.regexp_count(line, F.lit(MARKS)) <= MAX_MARKS_PERCENT * n_chars)
            & (20 * F.regexp_count(line, F.lit(SEPARATORS)) <= n_chars)
            & ~stock)


def passing_lines(text: Column) -> Column:
    """The lines of a text that pass, in order."""
    paragraphs = F.filter(F.split(text, PARAGRAPH_END), lambda paragraph: paragraph.rlike(SENTENCE_END))
    return F.filter(F.split(F.array_join(paragraphs, "\n"), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]") & line_passes(line))


def _with_repeated_words(documents: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in runs of three that occur twice or more in the text.

    Each run becomes one integer, its hash above and its position below, in as
    many bits as the text needs. Once sorted, equal runs are neighbours, which
    a look at their words confirms; the union of their positions is then
    measured in order.
    """
    words, unit = F.col("words"), F.col("unit")
    runs = F.slice(F.arrays_zip(words.alias("a"), _tail(words, 1).alias("b"), _tail(words, 2).alias("c")),
                   1, F.greatest(F.size(words) - 2, F.lit(0)))
    keyed = (documents.withColumn("unit", F.expr("shiftleft(1L, length(bin(size(words))))"))
             .withColumn("keys", F.sort_array(F.transform(runs, lambda run, at: F.xxhash64(
                 run["a"], run["b"], run["c"]).bitwiseAND(-unit).bitwiseOR(at.cast("long"))))))

    def place(key: Column) -> Column:
        return key.bitwiseAND(unit - 1).cast("int")

    def run_at(key: Column) -> Column:
        return F.slice(words, place(key) + 1, 3)

    neighbours = F.arrays_zip(F.col("keys").alias("left"), _tail(F.col("keys"), 1).alias("right"))
    equal = F.filter(neighbours, lambda pair: (pair["left"].bitwiseXOR(pair["right"]) < unit)
                     & (pair["left"].bitwiseXOR(pair["right"]) >= 0)
                     & (run_at(pair["left"]) == run_at(pair["right"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.transform(
        equal, lambda pair: F.array(place(pair["left"]), place(pair["right"]))))))
    gaps = F.arrays_zip(F.col("starts").alias("start"), _tail(F.col("starts"), 1).alias("next"))
    return (keyed.withColumn("starts", starts)
            .withColumn("n_repeat_words", F.aggregate(gaps, F.lit(0), lambda total, gap: total + F.coalesce(
                F.least(gap["next"] - gap["start"], F.lit(3)), F.lit(3))).cast("long")))


def judge_documents(documents: DataFrame) -> DataFrame:
    """Clean and judge every document (``text``); the others columns come back in ``document``.

    Besides ``document``, returns ``clean_text`` (the lines that pass, null
    if the text is), the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, ``lost_percent`` (of the
    characters in words), ``base_failed`` and ``kept``. A null, empty or blank
    text has zero counts and is not kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    with_words = documents.select(
        F.struct("*").alias("document"), text.alias("text"),
        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = _with_repeated_words(with_words).select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.array_join(passing_lines(F.col("text")), "\n").alias("clean_text"))
    n_words, word_chars = F.col("n_words"), F.col("word_chars")
    left = F.length(F.regexp_replace("clean_text", WHITE_SPACE, ""))
    judged = counted.select(
        "*",
        F.when(word_chars > 0, 100 * (word_chars - left) / word_chars).otherwise(0.0).alias("lost_percent"),
        ((n_words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words)).alias("base_failed"))
    judged = (judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost_percent") <= MAX_LOST_PERCENT))
              .withColumn("clean_text", F.when(F.col("document.text").isNotNull(), F.col("clean_text"))))
    return fence(judged, *(c for c in judged.columns if c != "document"))


def clean_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, in the same columns, reduced to the lines that pass.

    ``n_chars``, where there is such a column, follows the new text.
    """
    judged = judge_documents(documents).where("kept")
    changed = {"text": F.col("clean_text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.length("clean_text").cast(documents.schema["n_chars"].dataType)
    return judged.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in documents.columns))


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict for every document of a corpus."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "lost_percent")
