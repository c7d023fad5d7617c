"""Queries that run each corpus operator on the full tables in a directory and return comparable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.llm.common.tokens import TOKEN_DTYPE, TokenizerSpec
from pitmetry.llm.decontamination import find_contamination
from pitmetry.llm.extraction import extract_text, fit_weights
from pitmetry.llm.language import fit_language_identifier, identify_languages
from pitmetry.llm.near_duplicates import similarity_classes
from pitmetry.llm.packing import pack_sequences
from pitmetry.llm.repeats import find_repeats
from pitmetry.llm.search import quantize, top_k
from pitmetry.llm.sharding import read_shards, write_shards
from pitmetry.llm.tables import read_table
from pitmetry.llm.token_files import read_tokens, write_tokens
from pitmetry.llm.toxicity import fit_toxicity, score_toxicity
from pitmetry.session import new_scratch_path


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    docs = _read_documents(spark, sf_dir).select(
        "doc_id", "text", "lang", _in_fold(2, of=4).alias("held_out")
    )
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram or by a full match of a shorter item."""
    contamination = find_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes in each document covered by repeated 200-byte substrings, and hash the remaining bytes."""
    byte_count = F.zeroifnull(F.octet_length("text")).cast("long")
    return find_repeats(_read_documents(spark, sf_dir)).select(
        "doc_id",
        byte_count.alias("n_bytes"),
        (byte_count - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write 16 shards clustered by language, source and size, then read back each document's location."""
    text = F.coalesce("text", F.lit(""))
    output_dir = new_scratch_path(spark, "shards")
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "size", F.octet_length(text).cast("long") + 1
    )
    write_shards(docs, output_dir, ["lang", "source", "size"])
    return read_shards(spark, output_dir).select(
        "doc_id",
        "size",
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with explicit article markup."""
    pages = read_table(spark, sf_dir, "pages", spread_by="page_id")
    return extract_text(pages, fit_weights(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a third of the documents from training."""
    docs = _read_documents(spark, sf_dir)
    is_held_out = _in_fold(1, of=3)
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's start offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_tokens(
        read_table(spark, sf_dir, "documents"),
        output_dir,
        TokenizerSpec.load("word_bpe_49k.json"),
        end_id=1,
    )
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each piece's location and checksum."""
    sequences = pack_sequences(
        _read_documents(spark, sf_dir),
        TokenizerSpec.load("byte_bpe_50k.json"),
        end_id=0,
    )
    byte_offset, byte_count = (
        (F.col(name) * TOKEN_DTYPE.itemsize).cast("int")
        for name in ("offset", "length")
    )
    checksum = F.crc32(F.col("ids").substr(byte_offset + 1, byte_count)).alias(
        "ids_crc32"
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster id and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return similarity_classes(_read_documents(spark, sf_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents", spread_by="doc_id")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
