"""Document fingerprints as sketches of word shingles.

A sketch keeps every shingle hash below a fixed share of all hash values, whatever the length of the text. So the same
shingles are kept everywhere, the share of a text that another contains can be read off the sketches even if one is far longer,
and the sketch of two texts together is the union of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

#: Words of a shingle. Pairs leave short texts enough of them to compare.
SHINGLE_WORDS = 2
#: Share of all hash values below which a shingle is kept.
KEPT_SHARE = 0.5
#: Bits of a kept hash.
HASH_BITS = 32


def with_sketch(rows: DataFrame, text: str, sketch: str) -> DataFrame:
    """``rows`` plus the sorted sketch of a text column. Words are what ASCII white space parts. A text of fewer words
    than a shingle is one shingle; a text without words, or a null, has an empty sketch. If all hashes of a text lie above the
    threshold, the smallest is kept, so that only texts without words look alike for want of hashes."""
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # Each step is a column of its own: a lambda would work out an inner expression again for every element.
    hashed = rows.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    shingles = F.slice(
        F.transform("_words", lambda w, i: F.xxhash64(w, *[F.get("_words", i + k) for k in range(1, SHINGLE_WORDS)])),
        F.lit(1), F.greatest(F.size("_words") - (SHINGLE_WORDS - 1), F.least(F.size("_words"), F.lit(1))))
    hashed = hashed.withColumn("_shingles", shingles)
    hashed = hashed.withColumn("_shingles", F.transform("_shingles", lambda h: F.shiftrightunsigned(h, 64 - HASH_BITS)))
    kept = F.filter("_shingles", lambda h: h < int(KEPT_SHARE * 2 ** HASH_BITS))
    hashed = hashed.withColumn("_kept", F.when(F.size(kept) > 0, kept).when(
        F.size("_shingles") > 0, F.array(F.array_min("_shingles"))).otherwise(kept))
    return hashed.withColumn(sketch, F.sort_array(F.array_distinct("_kept"))).drop("_words", "_shingles", "_kept")


def containment(one: str, other: str) -> Column:
    """Share (0 to 1) of the smaller sketch that the other contains; 1 if both are empty, 0 if one is."""
    least = F.least(F.size(one), F.size(other))
    return (F.when(least > 0, F.size(F.array_intersect(one, other)) / least)
            .otherwise((F.size(one) == F.size(other)).cast("double")))


def as_text(sketch: str) -> Column:
    """A sketch as one string: 8 hex digits for each hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), ""))


def with_next_text(docs: DataFrame, ranges: int = 256, most_rows: int = 100_000) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the text of the document with the next smaller id; after the smallest
    comes the largest. Null ids come last.

    Ids are dealt into ``ranges`` of about equal numbers of rows, however they are spread, and those of a large corpus
    into equal parts of about ``most_rows``. Each bucket gets a copy of the row that follows its last, so no task has
    to see the whole order.
    """
    span = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(ranges + 1)]).alias("cuts"),
                    F.count("*").alias("n")).first()
    cuts = span.cuts or [0] * (ranges + 1)
    parts = max(1, span.n // (ranges * most_rows))
    starts = F.array(*[F.lit(c).cast("long") for c in cuts[:-1]])
    widths = F.array(*[F.lit(max(1.0, (b - a) / parts)) for a, b in zip(cuts, cuts[1:])])
    at = F.greatest(F.size(F.filter(starts, lambda c: c <= F.col("doc_id"))) - 1, F.lit(0))
    part = F.floor((F.col("doc_id").cast("double") - F.get(starts, at).cast("double")) / F.get(widths, at))
    bucket = at * F.lit(parts) + F.greatest(F.lit(0), F.least(part, F.lit(parts - 1)))
    rows = docs.select("doc_id", "text", F.when(F.col("doc_id").isNull(), -1).otherwise(bucket).cast("long").alias("bucket"))
    heads = rows.groupBy("bucket").agg(F.max(F.struct("doc_id", "text")).alias("head"))
    order = W.Window.orderBy("bucket")  # over one small row for each bucket
    buckets = rows.select("bucket").distinct().select(
        "bucket", F.coalesce(F.lead("bucket").over(order), F.first("bucket").over(order)).alias("above"))
    copies = heads.join(buckets, "bucket").select("head.doc_id", "head.text", F.col("above").alias("bucket"))
    both = rows.withColumn("copied", F.lit(False)).unionByName(copies.withColumn("copied", F.lit(True)))
    downwards = W.Window.partitionBy("bucket").orderBy(
        "copied", F.desc_nulls_last("doc_id"), F.desc_nulls_last("text"))
    return (both.withColumn("next_text", F.lead("text").over(downwards)).where("not copied")
            .select("doc_id", "text", "next_text"))


def sketch_edits(docs: DataFrame) -> DataFrame:
    """How well sketches recognise a text after half of it was replaced.

    The edited text keeps a document's first half and takes as many characters as the other half has (or all there
    are) from the start of the next text. Columns: ``doc_id``, ``n_chars``, ``edited``, the sketches ``sketch``,
    ``edited_sketch`` and ``next_sketch``, and the containment ``near_edited`` and ``near_next``. A null text counts
    as empty, repeated rows stay repeated, a single document is its own neighbour, an empty table gives an empty
    result, and other columns are ignored.
    """
    rows = with_next_text(docs).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("next_text", F.lit("")).alias("next_text"))
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - half),
                                              F.left("next_text", half)))
    for text, sketch in (("text", "sketch"), ("edited", "edited_sketch"), ("next_text", "next_sketch")):
        rows = with_sketch(rows, text, sketch)
    return rows.drop("text", "next_text").withColumns({
        "near_edited": containment("sketch", "edited_sketch"), "near_next": containment("sketch", "next_sketch")})
