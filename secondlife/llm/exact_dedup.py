"""Exact duplicates by sorting content.

Sampled splitters range-partition the normalised texts, each partition is sorted (on disk
where memory ends), and equal texts then stand next to each other, where whole texts are
compared.  Texts so frequent that one range could not hold them evenly are dealt over
several ranges, and the few winners of those ranges are compared at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
#: Share of all rows from which one text is dealt over several ranges, and over how many.
FREQUENT_SHARE, FREQUENT_RANGES = 0.002, 64
#: Leading characters that splitters are made of, so that the sample stays small; a hash of the
#: whole text parts the many texts that only begin alike.
SPLITTER_CHARS = 48


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    return reduce(lambda t, space: F.replace(t, F.lit(space), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def _compared(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each row of ``docs`` as ``row``, and ``group`` with ``keep_id, group_size, kept, text_sha256``."""
    docs = docs.select(F.struct(*docs.columns).alias("row"))
    id_column, text_column = f"row.{id_column}", f"row.{text_column}"
    content = without_white_space(F.col(text_column))
    order = F.struct((-F.coalesce(F.length(text_column), F.lit(0))).alias("longest"), F.col(id_column).isNull().alias("no_id"),
                     F.col(id_column).alias("id"))
    found = docs.select(F.xxhash64(content).alias("hash")).stat.freqItems(["hash"], FREQUENT_SHARE).first()
    frequent = F.xxhash64("_content").isin(list(found[0] or []))
    deal = F.when(frequent, F.pmod(F.xxhash64(id_column, F.lit("range")), F.lit(FREQUENT_RANGES))).otherwise(F.lit(-1))
    rows = docs.withColumn("_content", content).withColumn("_deal", deal)
    # At most 1 / FREQUENT_SHARE texts are dealt out, so their winners fit any broadcast.
    dealt = (rows.filter("_deal >= 0").groupBy(F.sha2(F.col("_content").cast("binary"), 256).alias("_digest"))
             .agg(F.min(F.struct(order.alias("order"), "_deal")).alias("_best"), F.count("*").alias("_size")))
    equal = Window.partitionBy("_start", "_hash", "_deal", "_content")
    ranged = (rows.withColumn("_start", F.substring("_content", 1, SPLITTER_CHARS))
              .withColumn("_hash", F.xxhash64("_content")).drop("_content")
              .repartitionByRange("_start", "_hash", "_deal").withColumn("_content", content).withColumn("_order", order)
              .withColumns({"_place": F.row_number().over(equal.orderBy("_order")), "_first": F.first("_order").over(equal.orderBy("_order")),
                            "_count": F.count("*").over(equal)}))
    compared = ranged.withColumn("_digest", F.sha2(F.col("_content").cast("binary"), 256))
    if found[0]:
        compared = compared.join(F.broadcast(dealt), "_digest", "left")
    else:
        compared = compared.withColumns({"_best": F.lit(None).cast("struct<order:struct<id:long>,_deal:int>"), "_size": F.lit(None).cast("long")})
    dealt_out = F.col("_deal") >= 0
    group = F.struct(F.when(dealt_out, F.col("_best.order.id")).otherwise(F.col("_first.id")).alias("keep_id"),
                     F.when(dealt_out, F.col("_size")).otherwise(F.col("_count")).alias("group_size"),
                     ((F.col("_place") == 1) & (~dealt_out | (F.col("_deal") == F.col("_best._deal")))).alias("kept"),
                     F.col("_digest").alias("text_sha256"))
    return compared.select("row", group.alias("group"))


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the row of its group that stays, and the group's size.

    Texts are equal when identical without white space.  The row with the longest original
    text stays, then the one with the smallest id; of repeated rows with that id, one.
    Null texts count as empty and are equal to each other.  An empty table gives no rows.
    Columns: ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    return (_compared(docs.select(id_column, text_column), id_column, text_column)
            .select(F.col(f"row.{id_column}").alias("doc_id"), "group.*"))


def without_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    return _compared(docs, id_column, text_column).filter("group.kept").select("row.*")
