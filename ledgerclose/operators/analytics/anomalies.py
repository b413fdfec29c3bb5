"""Anomaly scoring of journal documents against their company's posting patterns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose.functions.money import CREDIT, DEBIT, debit_credit_totals
from ledgerclose.operators.generic.running import with_running_aggregates
from ledgerclose.operators.journal.postings import (
    deduplicate_headers,
    deduplicate_lines,
)
from ledgerclose.sources.folders import materialize
from ledgerclose.sources.schemas import DOCUMENT_KEY

# Maps each feature to the SQL expression that assigns a document to a histogram bin. Amounts are
# binned by half orders of magnitude, entry times by three hours, and entry delays by powers of two.
ANOMALY_FEATURES = {
    "amount": "floor(2 * log10(amount))",
    "accounts": "struct(main_debit_account, main_credit_account)",
    "user": "entered_by",
    "entry_time": "struct(weekday(entered_at) >= 5, hour(entered_at) div 3)",
    "entry_delay": "sign(days_to_entry) * ceil(log2(abs(days_to_entry) + 1))",
}


def score_documents(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each document's anomaly ``score``, per-company ``review_rank`` and main ``reason``.

    Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each feature in
    ``ANOMALY_FEATURES`` adds the log2 ratio of the company's largest bin count to the count of the
    document's bin: 0 is the most common, and 10 is about a thousand times rarer. A missing header
    or amount gets its own bin.
    """
    documents = materialize(_build_document_features(lines, headers))
    bins = F.array(
        [
            F.xxhash64(F.expr(bin_expr).cast("string"))
            for bin_expr in ANOMALY_FEATURES.values()
        ]
    )
    binned = documents.select("*", F.posexplode(bins).alias("habit", "class"))
    max_bin_count = F.max("count").over(Window.partitionBy("company", "habit"))
    bin_scores = materialize(
        binned.groupBy("company", "habit", "class")
        .count()
        .select(
            "company",
            "habit",
            "class",
            F.log2(max_bin_count / F.col("count")).alias("bits"),
        )
    )

    score_cols = [f"{feature}_score" for feature in ANOMALY_FEATURES]
    top_feature_pos = F.array_position(
        F.array(score_cols), F.greatest(*score_cols)
    ).cast("int")
    scored = (
        binned.join(bin_scores, ["company", "habit", "class"])
        .groupBy(documents.columns)
        .agg(
            *(
                F.expr(f"sum(if(habit = {i}, bits, 0)) as {name}")
                for i, name in enumerate(score_cols)
            )
        )
        .withColumn("score", F.expr(" + ".join(score_cols)))
        .withColumn(
            "reason",
            F.when(
                F.col("score") > 0,
                F.element_at(F.lit(list(ANOMALY_FEATURES)), top_feature_pos),
            ),
        )
    )
    order_by = [F.desc("score"), "fiscal_year", "document"]
    return with_running_aggregates(
        scored, ["company"], order_by, {"review_rank": F.lit(1)}
    )


def _build_document_features(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per document with its header, amount and the accounts of its largest lines."""

    def main_account_expr(side: str) -> str:
        return f"max(if(side = '{side}', struct(local_amount, account), null)).account"

    line_aggregates = (
        deduplicate_lines(lines, "account", "side", "local_amount")
        .groupBy(DOCUMENT_KEY)
        .agg(
            *debit_credit_totals(),
            F.expr(main_account_expr(DEBIT)).alias("main_debit_account"),
            F.expr(main_account_expr(CREDIT)).alias("main_credit_account"),
        )
    )
    header_cols = ["doc_type", "posting_date", "entered_at", "entered_by"]
    return (
        deduplicate_headers(headers, *header_cols)
        .join(line_aggregates, DOCUMENT_KEY, "full")
        .selectExpr(
            *DOCUMENT_KEY,
            *header_cols,
            "datediff(entered_at, posting_date) as days_to_entry",
            "greatest(debit, credit) as amount",
            "main_debit_account",
            "main_credit_account",
        )
    )
