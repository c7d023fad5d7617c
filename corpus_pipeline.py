"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve the input columns, passing any extra columns through unchanged. Texts are processed in full regardless of
length, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.llm.common.scratch import scratch_tables
from pitmetry.llm.common.tokens import TokenizerSpec
from pitmetry.llm.decontamination import remove_contamination
from pitmetry.llm.language import drop_rejected, fit_language_identifier
from pitmetry.llm.near_duplicates import drop_near_duplicates
from pitmetry.llm.packing import pack_sequences
from pitmetry.llm.repeats import remove_repeats
from pitmetry.llm.tables import read_table
from pitmetry.session import build_session, materialize, temporary_intermediates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language learned from the ``lang`` labels.

    Rows with a null ``lang`` are filtered by the same rules. Retained rows are unchanged.
    """
    return drop_rejected(docs, fit_language_identifier(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the lowest id. Null ids sort last."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte passages and drop documents left empty. Null and empty input texts are kept."""
    return _recompute_n_chars(remove_repeats(docs))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in ``benchmark`` and drop documents left empty. Null and empty input texts are kept."""
    return _recompute_n_chars(
        remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences, each with a list of its segments. Null text is treated as empty."""
    return pack_sequences(docs, TokenizerSpec.load("byte_bpe_50k.json"), end_id=0)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared directory, so losing an executor never forces an earlier
    stage to be recomputed. Only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents", spread_by="doc_id")
    *cleaning_stages, (_, final_stage) = PIPELINE_STAGES
    with scratch_tables(spark) as save:
        for _, stage in cleaning_stages:
            with temporary_intermediates(spark):
                docs = save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the text length, keeping the existing value where the text is null."""
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args()
    spark = build_session("corpus pipeline")
    with temporary_intermediates(spark):
        run(spark, options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
