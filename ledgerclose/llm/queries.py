"""Queries that run each operator with its production settings on a full table in a data directory.

Large outputs such as texts and token ids are reported as digests, so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.llm import bpe
from ledgerclose.llm.bpe_model import BpeModel
from ledgerclose.llm.jaccard_join import cluster_near_duplicates
from ledgerclose.llm.learning import held_out
from ledgerclose.llm.licenses import scan_licenses
from ledgerclose.llm.line_dedup import drop_repeated_lines
from ledgerclose.llm.mixing import plan_mixture
from ledgerclose.llm.neighbours import nearest_neighbours
from ledgerclose.llm.personal_data import SEED_REGEXES, find_personal_data
from ledgerclose.llm.quality_grades import fit_grades
from ledgerclose.llm.quality_rules import evaluate_quality
from ledgerclose.llm.toxicity import fit_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"

# License names whose exact matches are reported separately from all other matches.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), count=20)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions, scored by its best-matching notice."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    base_matches = F.filter(
        "notices", lambda x: (x.edits == 0) & x.phrase.isin(*BASE_PHRASES)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
        _format_spans(F.col("notices"), "label").alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, load_tokenizer(tokenizer), packed=True, round_trip=True
    ).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of links."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_REGEXES
        ),
        F.sha2(_format_spans(filter_spans(*SEED_REGEXES), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text metrics and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mixture the same size as the corpus, with more balanced source weights."""
    return plan_mixture(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document.

    Negative labels are used only to estimate the class prior.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~held_out())
    )
    prior = (
        labels.distinct().agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0]
        or 0.0
    )
    model = fit_toxicity(docs.filter(~held_out()), labels.filter("toxic = 1"), prior)
    return model.score(docs).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_grades(
    spark: SparkSession, data_dir: str, pass_grade: float = 1
) -> DataFrame:
    """Fit a grade model on the training split and score every document.

    Grades are 0 for low-quality text, 1 for good-quality toxic text, and 2 for other good text.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    model = fit_grades(
        docs, labels.selectExpr("doc_id", "quality * if(toxic = 1, 1, 2) as grade")
    )
    return model.score(docs, pass_grade).withColumn("held_out", held_out())


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, returning line counts and a digest of the output text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def load_tokenizer(path: str | None = None) -> BpeModel:
    """Load the tokenizer at ``path``, defaulting to the end-of-word BPE in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer, or set TOKENIZER_DIR to where {TOKENIZER_FILE} is"
        )
    return BpeModel(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def _format_spans(spans: Column, field: str) -> Column:
    """Format spans as comma-separated ``label:start:end``, reading each label from ``field``."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span[field], span.start, span.end)
    )
    return F.array_join(parts, ",")
