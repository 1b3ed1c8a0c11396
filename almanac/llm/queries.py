"""Corpus jobs over the stored ``documents`` and ``labels`` tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import (
    collocations,
    exact,
    language,
    licenses,
    mixing,
    neighbours,
    packing,
    repeats,
    search,
    simhash,
    sketches,
    tokens,
    toxicity,
)
from almanac.llm.texts import read_documents, remainder, stored
from almanac.sources.tables import run_dir, table_path


def _hex(number: str) -> Column:
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix of all sources takes of every document, in all and for each output shard, and its source's
    target."""
    shares = mixing.mix_shares(read_documents(spark, tables_dir))
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda total, take: total + take.words)
    by_shard = F.transform("takes", lambda take: F.struct(take.shard.alias("shard"), take.words.alias("words")))
    return shares.select("doc_id", "size", "source_size", "target", taken.alias("taken"), by_shard.alias("taken_by_shard"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = read_documents(spark, tables_dir)
    held_out = remainder("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select("row.doc_id", "lang_pred", "score", "ambiguous").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group that it belongs to."""
    groups = simhash.near_groups(read_documents(spark, tables_dir), shingle_words=3, radius=2)
    return groups.select("doc_id", _hex("fingerprint").alias("fingerprint"), "component_id")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    pieces = stored(packing.token_pieces(read_documents(spark, tables_dir), tokens.tokenizer_file(), 2, 1024), "pieces")
    # Only the checksums of the ids are asked for, so the ids themselves need not travel to their places.
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.place_pieces(checked, 1024)


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents as packed files and describes every document as read back."""
    path = f"{run_dir(spark, 'llm')}/tokens"
    tokens.write_tokens(read_documents(spark, tables_dir), path, tokens.tokenizer_file(), end_id=0)
    return tokens.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is held out from learning."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    held_out = remainder("doc_id", 5) == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that occur more than once."""
    cut = repeats.remove_repeats(read_documents(spark, tables_dir))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch of every document and of an edited form of it, with their likeness and that of the next document."""
    rows = sketches.sketch_edits(read_documents(spark, tables_dir))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       sketches.as_text("sketch").alias("fingerprint"),
                       sketches.as_text("edited_sketch").alias("edited_fingerprint"), "near_edited", "near_next")


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names, and where its plain licence phrases stand."""
    starts = F.transform("base", lambda b: b.start.cast("long"))
    base_labels = F.array_sort(F.array_distinct(F.transform("base", lambda b: b.label)))
    return licenses.scan_licenses(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    return exact.copy_groups(read_documents(spark, tables_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations.collocations(read_documents(spark, tables_dir))


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that rank highest for each text of the ``benchmark`` table."""
    return search.search(read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")), most=20)


def pack_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens that hold similar documents."""
    pieces = neighbours.pack_with_neighbours(read_documents(spark, tables_dir), tokens.tokenizer_file("word_bpe_49k.json"), 1, 2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
