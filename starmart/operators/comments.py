"""What customers write in their reviews."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions.numeric import round_ratio

#: A letter with the letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Texts in lower case, with letters and accents composed (Unicode NFC)."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t).lower(), na_action="ignore")


def review_words(reviews: DataFrame) -> DataFrame:
    """Per word of review titles and messages: the reviews that use it, and their mean score.

    Spark has no function for composed Unicode, so texts that hold only ASCII, for
    which it changes nothing, stay in the JVM and the others go through pandas.
    """
    texts = reviews.select("review_score", F.concat_ws("\n", "review_comment_title", "review_comment_message").alias("text"))
    plain = F.col("text").rlike(r"^\p{ASCII}*$")
    words = texts.where(plain).withColumn("text", F.lower("text")).unionByName(
        texts.where(~plain).withColumn("text", composed("text"))).select(
        "review_score", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("reviews"), F.sum("review_score").alias("score")).select(
        "word", "reviews", round_ratio(F.col("score"), F.col("reviews"), 2).alias("avg_review_score"))
