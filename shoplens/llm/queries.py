"""The operators of this package applied to whole tables of a folder, each as (spark, table_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import byte_bpe
from shoplens.llm.automaton import remove_repeated_passages
from shoplens.llm.collocations import mine_collocations
from shoplens.llm.decontaminate import find_leaks
from shoplens.llm.entropy_difference import score_entropy_difference
from shoplens.llm.filter_audit import audit_orders, failure_counts
from shoplens.llm.line_quality import LineQuality, fit_line_quality
from shoplens.llm.shingle_join import link_similar_texts
from shoplens.llm.suffix_order import remove_repeated_bytes
from shoplens.llm.token_counts import count_tokens, read_pieces
from shoplens.llm.vector_join import link_similar_vectors
from shoplens.llm.warc import find_captures, read_captures, write_archive


def table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def vocabulary(spark: SparkSession) -> dict[bytes, int]:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_digests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document, the number of its tokens and digests of their ids and of the decoded bytes."""
    ranks = vocabulary(spark)
    coded = byte_bpe.encode(table(spark, table_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    digested = coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                            F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"))
    return byte_bpe.decode(digested, ranks).select("doc_id", "n_tokens", "ids_sha256",
                                                   F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_bytes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document, what is left after every 400-byte string that occurs twice is cut out."""
    out = remove_repeated_bytes(table(spark, table_dir, "documents").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.b - r.a)
    return out.select("doc_id", (F.length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per page, its record as read back from the archives through their index."""
    pages = table(spark, table_dir, "pages")
    archive = write_archive(pages)
    records = read_captures(archive, find_captures(archive, pages), payloads=False)
    return records.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def held_out(key: str = "doc_id"):
    """Whether a labelled row is kept from learning: a third of them, by a checksum of the id."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def quality_model(spark: SparkSession, table_dir: str, most: int = 4000) -> LineQuality:
    """The line model, learnt from at most ``most`` labelled documents that are not held out.

    They are chosen by a hash of their ids, before any text is read; so few
    ids can be sent to every task, and no other text moves.
    """
    labels = (table(spark, table_dir, "labels").where(~held_out() & F.col("quality").isNotNull())
              .select("doc_id", F.col("quality").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return fit_line_quality(table(spark, table_dir, "documents").join(F.broadcast(labels), "doc_id").select("text", "good"), most)


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of every document, by a model of its lines."""
    docs = table(spark, table_dir, "documents").select("doc_id", "text")
    return quality_model(spark, table_dir).score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document, its class of near copies and the number of documents that are like it."""
    return link_similar_texts(table(spark, table_dir, "documents").select("doc_id", "text")).drop("text")


def domain_scores(spark: SparkSession, table_dir: str, most: int = 4_000_000) -> DataFrame:
    """How close each document is to those labelled good, by cross-entropy difference.

    Up to ``most`` ids of good documents are sent to every task, so that texts
    stay where they are; more are joined by a shuffle.
    """
    good = table(spark, table_dir, "labels").where("quality = 1").select("doc_id").distinct().withColumn("good", F.lit(True))
    good = F.broadcast(good) if good.count() <= most else good
    docs = table(spark, table_dir, "documents").select("doc_id", "text").join(good, "doc_id", "left")
    scored = score_entropy_difference(docs.withColumn("target", F.coalesce("good", F.lit(False))))
    return scored.select("doc_id", "n_words", "score")


def similar_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per vector, how many others are within a cosine of 0.9, and its connected component."""
    return link_similar_vectors(table(spark, table_dir, "embeddings").select("vec_id", "embedding")).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document, what is left after every passage of 35 words that occurs twice is cut out."""
    out = remove_repeated_passages(table(spark, table_dir, "documents").select("doc_id", "text"))
    spaced = F.trim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


def leaked_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """A row for each benchmark item that a document holds a passage of."""
    found = find_leaks(table(spark, table_dir, "documents"), table(spark, table_dir, "benchmark"))
    return found.select("doc_id", F.col("item").alias("item_id"), F.col("start").alias("start_word"),
                        F.col("n_alike").alias("n_words_alike"))


def token_lengths(spark: SparkSession, table_dir: str, most: int = 4096) -> DataFrame:
    """Per document, its tokens under the 32,000-piece vocabulary, and whether a context of ``most`` is too short for it."""
    scores = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counted = count_tokens(table(spark, table_dir, "documents").select("doc_id", "text"), scores)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > most).alias("over_limit"))


def collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return mine_collocations(table(spark, table_dir, "documents"))


def filter_overlap(spark: SparkSession, table_dir: str) -> DataFrame:
    """What five document filters remove per language, in every order."""
    return audit_orders(failure_counts(table(spark, table_dir, "documents"), table(spark, table_dir, "labels")))
