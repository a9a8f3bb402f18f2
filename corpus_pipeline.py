"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`. Its output is materialized as Parquet and read back as the next
stage's `docs`, so losing an executor recomputes at most part of one stage. All stages but the last preserve the
`documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm.expressions import WORD_PATTERN
from tallybook.llm.jaccard_join import keep_one_per_group
from tallybook.llm.line_dedup import remove_repeated_chunks
from tallybook.llm.mixing import plan_mix
from tallybook.llm.packing import pack_documents, sequence_pieces
from tallybook.llm.quality_rules import filter_by_policy
from tallybook.llm.queries import (
    END_OF_DOCUMENT_ID,
    SOURCE_WEIGHTS,
    known_insults,
    read_table,
    tokenizer_file,
)
from tallybook.scale.scratch import materialized


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    return filter_by_policy(docs, insults=known_insults(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence. Drop documents left with no words and update `n_chars`."""
    deduped_df = remove_repeated_chunks(docs).filter(F.col("text").rlike(WORD_PATTERN))
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and drop exact duplicate rows.

    A document with no words forms its own cluster.
    """
    return keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents by source weight to match the input word count. Each appears at most three times."""
    return plan_mix(docs, SOURCE_WEIGHTS).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1024-token sequences.

    Returns one row per document segment, with its position and token ids.
    """
    return sequence_pieces(pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT_ID))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's `documents`. Their results are written under `spark.checkpoint.dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name)
    return docs
