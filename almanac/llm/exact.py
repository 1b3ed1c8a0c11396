"""Exact deduplication with a two-pass Bloom filter: only rows whose content may repeat are shuffled.

The first pass hashes every content digest to bits of a filter and keeps the bits that two or more rows
set. The second pass lets every row through whose bits are not all kept: its content is certainly
unique. The rest, true copies and a few false alarms, are grouped by their full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.texts import ascii_lower, stored

#: Bits of one row of the filter table, as Spark's bitmap functions lay them out.
BLOCK_BITS = 32768
#: Bits of the filter for each input row, and the largest filter in bits (32 MB, so it may be broadcast).
#: Beyond that size more unique rows are grouped with the copies; the result stays the same.
BITS_PER_ROW, MAX_FILTER_BITS = 16, 1 << 28
#: A group of copies is large if it holds more than one in so many rows. There are fewer large groups than this.
LARGE_GROUPS = 1000


def content_digest(text: Column) -> Column:
    """SHA-256 of the text with A to Z lower-cased; a null text counts as empty."""
    return F.unhex(F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256))


def _places(digest: str, blocks: int) -> list[Column]:
    """The filter block of a digest and its two bits in it."""
    return [F.pmod(F.xxhash64(digest), F.lit(blocks)).alias("block"),
            F.pmod(F.xxhash64(digest, F.lit(1)), F.lit(BLOCK_BITS)).alias("bit1"),
            F.pmod(F.xxhash64(digest, F.lit(2)), F.lit(BLOCK_BITS)).alias("bit2")]


def _is_set(bit: str) -> Column:
    byte = f"cast(conv(hex(substring(bits, cast({bit} div 8 as int) + 1, 1)), 16, 10) as int)"
    return F.expr(f"getbit({byte}, cast({bit} % 8 as int)) = 1")


def mark_possible_copies(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """``rows`` (with a binary column ``digest``) plus ``may_repeat``, false where the digest is certainly
    unique among ``digests``. Nothing of ``rows`` is shuffled."""
    bits = min(MAX_FILTER_BITS, BITS_PER_ROW * max(digests.count(), 1))
    blocks = -(-bits // BLOCK_BITS)
    hit = (digests.select(*_places("digest", blocks))
           .select("block", F.explode(F.array_distinct(F.array("bit1", "bit2"))).alias("bit"))
           .groupBy("block", "bit").count().where("count > 1"))
    kept = hit.groupBy("block").agg(F.expr("bitmap_construct_agg(bit)").alias("bits"))
    placed = rows.select("*", *_places("digest", blocks))
    return (placed.join(F.broadcast(kept), "block", "left")
            .withColumn("may_repeat", F.coalesce(_is_set("bit1") & _is_set("bit2"), F.lit(False)))
            .drop("block", "bit1", "bit2", "bits"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document with the fate of its group of equal texts.

    Columns: ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``, ``kept``, ``digest``.
    Texts are equal when identical after lower-casing A to Z; a null text equals an empty one. Exactly one
    row of a group is kept, also when its largest id occurs in several rows. A null id sorts below all
    others. An empty table gives an empty result; other columns are ignored.
    """
    digests = stored(docs.select("doc_id", content_digest(F.col("text")).alias("digest"),
                                 F.monotonically_increasing_id().alias("row")), "digests")
    marked = mark_possible_copies(digests, digests)
    single = marked.where("not may_repeat").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    possible = marked.where("may_repeat")
    groups = stored(possible.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                                   F.count("*").alias("group_size")), "groups")
    # Rows of large groups learn their fate where they are, so that no task has to take in a whole one.
    large = F.broadcast(groups.where(F.col("group_size") * LARGE_GROUPS > digests.count()))
    others = possible.join(large, "digest", "left_anti").join(groups, "digest")
    return single.unionByName(possible.join(large, "digest").unionByName(others).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "digest"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, any columns, without copies: of equal texts the row with the largest ``doc_id``
    stays. Rows that are certainly unique pass through without a shuffle."""
    row = docs.select(F.struct("*").alias("row"), content_digest(F.col("text")).alias("digest"))
    marked = mark_possible_copies(row, stored(row.select("digest"), "digests"))
    survivors = marked.where("may_repeat").groupBy("digest").agg(
        F.max_by("row", F.struct("row.doc_id")).alias("row"))
    return marked.where("not may_repeat").select("row.*").unionByName(survivors.select("row.*"))
