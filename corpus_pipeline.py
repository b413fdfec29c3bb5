"""Pipeline that turns raw documents into a source-mixed, tokenised training corpus.

Each stage's output is materialised as Parquet in the shared folder and read by the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.llm import bpe
from ledgerclose.llm.jaccard_join import drop_near_duplicates
from ledgerclose.llm.line_dedup import drop_repeated_lines
from ledgerclose.llm.mixing import mix_sources
from ledgerclose.llm.quality_rules import filter_by_quality
from ledgerclose.llm.queries import load_tokenizer, read_table
from ledgerclose.sources.folders import materialize, quoted


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the quality rules. Null and empty texts are dropped."""
    return filter_by_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars``. No rows are dropped."""
    deduped_df = drop_repeated_lines(docs, with_counts=False)
    result_df = deduped_df.withColumn("n_chars", F.length("text").cast("long"))
    return result_df.select(*map(quoted, docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones (one row per copy); drop empty texts."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (empty for null text) and a hash of the decoded text."""
    return bpe.encode(docs, load_tokenizer(), round_trip=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
