"""Rule-based text quality, with the lines that a host repeats across its documents.

Menus, notices and other boilerplate stand in many documents of one host. Every
line is hashed in a normal form, and the distinct documents that hold it are
counted per host; lines above the host's limit are removed. A document of which
too little is left is rejected, as is one that fails the rules on its own text:
too few words, or too many in phrases that it repeats.

All of it is DataFrame functions. A text is split and measured in its own row,
and only hashes of lines are ever shuffled.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm.linking import saved

#: A line is boilerplate if more documents of its host hold it than both of these allow.
MOST_DOCUMENTS, MOST_SHARE = 10, 0.02
#: Texts need so many words, at first and after boilerplate has gone, and must keep this share of them then.
LEAST_WORDS, LEAST_LEFT = 50, 0.5
#: Per cent of a text's words that may stand in repeated phrases.
MOST_REPEATED = 50
PHRASE = 3

SPACES = r"[\x20\x09-\x0D]+"
HAS_WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def line_key(line: Column) -> Column:
    """Hash of a line's normal form: lower case, any digits alike, single spaces."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]+", "0"), SPACES, " ")))


def measure_texts(texts: DataFrame) -> DataFrame:
    """The rows (column ``text``, and others not named as here) with their ``MEASURES`` and ``lines``.

    ``n_repeat_words`` counts the words that stand in any run of three words that
    the text has more than once. ``lines`` has, for each line of the text, the hash
    of its normal form (null if it has no word) and its number of words.
    """
    texts = texts.withColumn("text", F.coalesce("text", F.lit("")))
    texts = texts.withColumns({"words": split_words(F.col("text")), "all_lines": F.split("text", "\n")}).withColumn(
        "full_lines", F.filter("all_lines", lambda line: line.rlike(HAS_WORD)))
    texts = texts.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long"),
        "lines": F.transform("all_lines", lambda line: F.when(line.rlike(HAS_WORD), F.struct(
            line_key(line).alias("key"), F.size(split_words(line)).alias("n")))),
        "phrases": F.when(F.size("words") >= PHRASE, F.transform(
            F.sequence(F.lit(0), F.size("words") - PHRASE), lambda k: F.xxhash64(*(F.get("words", k + d) for d in range(PHRASE)))))})
    # Most texts repeat no phrase. In the others, equal phrases are neighbours once sorted.
    texts = texts.drop("words", "all_lines", "full_lines").withColumn("sorted", F.when(
        F.size(F.array_distinct("phrases")) < F.size("phrases"),
        F.sort_array(F.transform("phrases", lambda phrase, at: F.struct(phrase.alias("phrase"), at.alias("at"))))))
    texts = texts.withColumn("found", F.sort_array(F.filter(
        F.transform("sorted", lambda own, k: F.when((F.get("sorted", k - 1)["phrase"] == own["phrase"])
                                                    | (F.get("sorted", k + 1)["phrase"] == own["phrase"]), own["at"])),
        lambda at: at.isNotNull())))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-PHRASE).alias("last"))
    covered = F.aggregate("found", start, lambda sum_, at: F.struct(
        (sum_["words"] + F.least(at - sum_["last"], F.lit(PHRASE))).alias("words"), at.alias("last")), lambda sum_: sum_["words"])
    return texts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("phrases", "sorted", "found")


def _text_key(host: str) -> Column:
    """What two rows of one host and text share."""
    return F.md5(F.concat(F.coalesce(F.col(host).cast("string"), F.lit("")), F.lit("\n"), F.coalesce("text", F.lit(""))))


def common_lines(measured: DataFrame) -> DataFrame:
    """(text_key, at, n): the boilerplate lines of each text, by their place in it, with their words.

    ``measured`` has text_key, host and lines. Copies of a text are one document here, so a
    text that is merely stored often loses nothing.
    """
    texts = measured.groupBy("text_key").agg(F.first("host").alias("host"), F.first("lines").alias("lines"))
    lines = saved(texts.select("text_key", "host", F.posexplode("lines").alias("at", "line"))
                  .select("text_key", "host", "at", "line.*").where("key is not null"), "lines")
    sizes = measured.groupBy("host").agg(F.count_distinct("text_key").alias("documents"))
    common = (lines.groupBy("host", "key", "text_key").agg(F.lit(1).alias("one")).groupBy("host", "key").agg(F.sum("one").alias("holders"))
              .where(F.col("holders") > MOST_DOCUMENTS).join(sizes, "host").where(F.col("holders") > MOST_SHARE * F.col("documents")))
    return lines.join(common.select("host", "key"), ["host", "key"]).select("text_key", "at", "n")


def judge_texts(documents: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict for each row of ``documents`` (doc_id, text and the column named by ``host``).

    Returns doc_id, text_key, the ``MEASURES``, base_failed (the text itself has too few
    words, or repeats itself too much), common (places of its boilerplate lines, null if none),
    n_common_words (their words) and kept. Kept are texts that pass and still have enough words
    without boilerplate. A null text has no words. Rows without a host are one host.
    """
    rows = documents.select("doc_id", _text_key(host).alias("text_key"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                            "text")
    measured = saved(measure_texts(rows).drop("text"), "text-measures")
    common = common_lines(measured).groupBy("text_key").agg(F.sum("n").alias("n_common_words"), F.sort_array(F.collect_list("at")).alias("common"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.col("n_common_words")
    return (measured.join(common, "text_key", "left").withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .select("doc_id", "text_key", *MEASURES, "base_failed", "common", "n_common_words",
                    (~failed & (left >= LEAST_WORDS) & (left >= LEAST_LEFT * F.col("n_words"))).alias("kept")))


def clean_texts(documents: DataFrame, host: str = "source") -> DataFrame:
    """The documents that are kept, with all their columns, and without boilerplate lines in ``text``."""
    judged = judge_texts(documents, host).where("kept").select(F.col("text_key").alias("_key"), F.col("common").alias("_common"))
    rows = documents.withColumn("_key", _text_key(host)).join(judged.dropDuplicates(["_key"]), "_key")
    rows = rows.withColumn("_lines", F.split("text", "\n")).withColumn(
        "_ends", F.concat(F.array(F.lit(-1)), "_common", F.array(F.size("_lines"))))
    # What lies between two removed lines stays.
    between = F.transform(F.sequence(F.lit(1), F.size("_ends") - 1), lambda k: F.slice(
        "_lines", F.get("_ends", k - 1) + 2, F.get("_ends", k) - F.get("_ends", k - 1) - 1))
    return rows.withColumn("text", F.when(F.col("_common").isNull(), F.col("text")).otherwise(
        F.array_join(F.flatten(between), "\n"))).select(documents.columns)


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for the whole documents table, each source being a host."""
    judged = judge_texts(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "n_common_words")
