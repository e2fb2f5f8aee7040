"""Jobs over the document and page tables of a folder, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.llm import (
    best_fit_packing, decontamination, language, lexical_search, main_text, packing,
    pseudo_likelihood, secret_scan, sharding, simhash, text_fingerprints, warc,
)
from tonecast.session import run_folder
from tonecast.sources.tables import read_table


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in 16 shards of near-equal bytes; ``slot`` is the place in the shard."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"),
                                      run_folder(spark, "slot-map"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot", "map_version")


def packed_documents(spark: SparkSession, folder: str,
                     tokenizer_folder: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 ids; one row per piece with a checksum of its
    ids. The vocabulary lies in ``tokenizer_folder``, by default that of TOKENIZER_DIR."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"),
                                    tokenizer_folder or os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints of three-word shingles are within 3 bits."""
    grouped = simhash.near_duplicates(read_table(spark, folder, "documents"), 3, 3)
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                          .alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_passages(docs, read_table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.col("found.items").cast("array<string>")), ",")
    return found.select(
        "record.doc_id", "found.n_words", "found.n_hit",
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("found")).alias("contaminated"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets in every document: counts, positions, and a digest of the base kinds."""
    docs = read_table(spark, folder, "documents")
    spans = docs.select("doc_id", secret_scan.find_secrets(docs)["spans"].alias("found"))

    def listed(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return spans.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare both and the next one."""
    texts = text_fingerprints.with_next_text(read_table(spark, folder, "documents"))
    prints = texts.select(
        "doc_id", "text", text_fingerprints.edited(F.col("text"), F.col("next_text")).alias("edit"),
        text_fingerprints.fingerprint(F.col("text")).alias("own"),
        text_fingerprints.fingerprint(F.col("next_text")).alias("next"))
    prints = prints.withColumn("edited", text_fingerprints.fingerprint(F.col("edit")))
    return prints.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edit", 256).alias("edited_sha256"),
        text_fingerprints.as_text(F.col("own")).alias("fingerprint"),
        text_fingerprints.as_text(F.col("edited")).alias("edited_fingerprint"),
        text_fingerprints.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        text_fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model trained on four fifths of the labels;
    the other fifth, ``held_out``, tells how good it is."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = language.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       language.identify(docs, model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
        "found.accepted")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then find every one of them through the capture index and read it."""
    pages = read_table(spark, folder, "pages")
    archive = run_folder(spark, "archive")
    directory = warc.write_archive(pages, archive)
    keys = pages.select(warc.url_key(F.col("url")).alias("key"))
    return warc.read_captures(keys, directory, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a language model trained on all of them: the summed log probability
    of the words, and its mean, which compares texts of different length."""
    docs = read_table(spark, folder, "documents")
    model = pseudo_likelihood.train(docs)
    scored = docs.select("doc_id", pseudo_likelihood.score_texts(docs, model).alias("found"))
    return scored.select("doc_id", "found.n_words", "found.log_prob",
                         F.try_divide("found.log_prob", "found.n_words").alias("mean_log_prob"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, folder, "pages")
    text = main_text.extract_text(pages, main_text.train(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all documents for each benchmark item by their common terms; the ten best of each."""
    return lexical_search.search(read_table(spark, folder, "documents"),
                                 read_table(spark, folder, "benchmark"))


def tightly_packed_documents(spark: SparkSession, folder: str,
                             tokenizer_folder: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of 2048 ids as can be found; one row per piece with
    a checksum of its ids. The vocabulary lies in ``tokenizer_folder``, by default that of
    TOKENIZER_DIR."""
    return best_fit_packing.pack_documents(
        read_table(spark, folder, "documents"),
        tokenizer_folder or os.environ["TOKENIZER_DIR"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
