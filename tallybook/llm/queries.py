"""Corpus operators exposed as functions of `(spark, data_dir)`, each run on a full table with production settings.

`data_dir` contains `documents`, `pages`, `labels` and `embeddings`, each stored as `<name>.parquet`.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import quality_rules, secret_scan
from tallybook.llm.html_extraction import extract_main_text
from tallybook.llm.insults import INSULTS, learn_insults
from tallybook.llm.jaccard_join import near_duplicate_groups
from tallybook.llm.line_dedup import remove_repeated_chunks
from tallybook.llm.mixing import plan_mix
from tallybook.llm.nearest_neighbours import build_index, search
from tallybook.llm.packing import pack_documents, sequence_pieces
from tallybook.llm.pseudonyms import pseudonymize
from tallybook.llm.quality_classifier import classify_quality
from tallybook.scale.scratch import scratch_folder
from tallybook.sources.filesystem import FileSystem

SOURCE_WEIGHTS = (1, 2, 3)
END_OF_DOCUMENT_ID = 2
QUERY_EVERY, NEIGHBOURS = 20, 20
# Spark redacts settings with "secret" in their name from its logs.
KEY_SETTING = "spark.tallybook.pseudonym.secret"
PUBLIC_KEY = "for trials only"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def known_insults(docs: DataFrame, data_dir: str) -> list[str]:
    """Return the English insult lexicon, plus terms learned from toxic documents if `data_dir` has a `labels` table."""
    spark = docs.sparkSession
    if not FileSystem(spark, data_dir).exists(f"{data_dir}/labels.parquet"):
        return list(INSULTS)
    return [*INSULTS, *learn_insults(docs, read_table(spark, data_dir, "labels"))]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the three generic secret kinds, and all spans as kind:start:end."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key in `spark.tallybook.pseudonym.secret`."""
    key = spark.conf.get(KEY_SETTING, PUBLIC_KEY)
    if key == PUBLIC_KEY:
        log.warning("%s is not set, so anyone can undo these pseudonyms", KEY_SETTING)
    docs = pseudonymize(read_table(spark, data_dir, "documents"), key.encode())
    return docs.select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        "replaced",
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule results and its outcome under the base and current policies."""
    docs = read_table(spark, data_dir, "documents")
    results = quality_rules.write_rule_results(
        docs, scratch_folder(spark, "ledger"), known_insults(docs, data_dir)
    )
    return results.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        (~quality_rules.BASE_POLICY.keeps(results.failures)).alias("base_failed"),
        quality_rules.CURRENT_POLICY.keeps(results.failures).alias("kept"),
        "failures",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product of every twentieth embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0),
        NEIGHBOURS,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking pairs with five-word shingle Jaccard similarity >= 0.8."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and return the probability that each document is of good quality."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, and return each text with its removed character count."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.length("text").alias("before")
    )
    removed_chars = F.coalesce(F.col("before") - F.length("text"), F.lit(0)).cast(
        "long"
    )
    return remove_repeated_chunks(docs).select(
        "doc_id", "text", removed_chars.alias("removed_chars")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences, and return each piece's position and a checksum of its token ids."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return sequence_pieces(sequences).drop("ids")
