"""Raw records that cleaning discards, with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.cleaners import KEYS
from starmart.operators.cleaning import Cleaned


def rejected_records(cleaned: Cleaned) -> DataFrame:
    """Discarded records of a table: table, ingest_seq, reason, copies, key_lost.

    A 'duplicate' lost to another record, or another copy of itself, with the same key;
    ``copies`` counts its rows removed so. A 'dropped' record was the one kept for its key,
    but lacks a required value. ``key_lost`` means that nothing of the key reaches the clean table.
    """
    keys = KEYS[cleaned.table]
    records = cleaned.raw.groupBy(*keys, "ingest_seq").agg(F.count("*").alias("delivered"))
    kept = cleaned.staged.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("ingest_seq").alias("kept_seq"),
                                 (~cleaned.keep).alias("key_lost"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    is_kept = F.col("ingest_seq") == F.col("kept_seq")
    reasons = F.array(F.struct(F.lit("duplicate").alias("reason"), (F.col("delivered") - is_kept.cast("long")).alias("copies")),
                      F.struct(F.lit("dropped").alias("reason"), (is_kept & F.col("key_lost")).cast("long").alias("copies")))
    return (records.join(kept, same).select(F.lit(cleaned.table).alias("table"), "ingest_seq", F.inline(reasons), "key_lost")
            .where("copies > 0").select("table", "ingest_seq", "reason", "copies", "key_lost"))
