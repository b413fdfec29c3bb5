"""Reconciliation of goods receipts against supplier invoices by purchase order line.

Input rows are not deduplicated: two identical rows count as two deliveries.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose.functions.money import (
    CENT,
    TOTAL,
    subtract_amounts,
    or_zero,
    prorate,
    signed,
    totals,
)
from ledgerclose.operators.generic.joins import (
    find_skewed_keys,
    salted_left_join,
    union_tables,
)
from ledgerclose.sources.folders import materialize

# Values of the ``side`` column in goods movements.
RECEIPT = "S"
RETURN = "H"

ORDER_LINE_KEY = ["company", "po", "po_line"]
TOTAL_QUANTITY_TYPE = "decimal(28,3)"


def invoice_lines(invoices: DataFrame) -> DataFrame:
    return invoices.select(
        "company", "invoice", "posting_date", F.inline("invoice_lines")
    )


def union_receipts_and_invoices(movements: DataFrame, invoices: DataFrame) -> DataFrame:
    """Union goods movements and invoice lines, with ``receipt_*`` and ``invoice_*`` measures.

    Goods returns are negative. Measures from a row's own source are never null, and those from the
    other source are always null.
    """
    common_cols = [*ORDER_LINE_KEY, "posting_date"]
    return union_tables(
        movements.select(
            *common_cols,
            signed("quantity").alias("receipt_quantity"),
            signed("amount").alias("receipt_amount"),
        ),
        invoice_lines(invoices).select(
            *common_cols,
            or_zero("quantity").alias("invoice_quantity"),
            or_zero("amount").alias("invoice_amount"),
        ),
    )


def find_receipt_invoice_mismatches(
    movements: DataFrame, invoices: DataFrame, tolerance: Decimal = CENT
) -> DataFrame:
    """Join receipts to invoice lines by order line and return the pairs whose amounts differ.

    A receipt with no invoice is compared with zero. Rows are compared individually, so a delivery
    billed in two parts appears twice. Use :func:`net_by_order_line` to compare totals instead.
    """

    def prefix_columns(prefix: str) -> list[str]:
        return [
            f"posting_date as {prefix}_date",
            f"quantity as {prefix}_quantity",
            f"amount as {prefix}_amount",
        ]

    received = movements.filter((F.col("side") == RECEIPT) & F.isnotnull("amount"))
    receipts = received.selectExpr(
        *ORDER_LINE_KEY, "movement_doc", *prefix_columns("receipt")
    )
    invoiced = invoice_lines(invoices).selectExpr(
        *ORDER_LINE_KEY, "invoice", *prefix_columns("invoice")
    )
    skewed_keys = materialize(find_skewed_keys(receipts, invoiced, ORDER_LINE_KEY))

    def filter_skewed(df: DataFrame) -> DataFrame:
        return df.join(skewed_keys, ORDER_LINE_KEY, "left_semi")

    def exclude_skewed(df: DataFrame) -> DataFrame:
        return df.join(skewed_keys, ORDER_LINE_KEY, "left_anti")

    # On skewed keys (large standing orders), nearly all pairs match. Compare each distinct receipt
    # amount once and join the mismatches back to the receipts, so the cost scales with the output
    # size rather than the number of pairs.
    amount_key = [*ORDER_LINE_KEY, "receipt_amount"]
    distinct_amounts = filter_skewed(receipts).select(amount_key).distinct()
    amount_pairs = salted_left_join(
        distinct_amounts, filter_skewed(invoiced), ORDER_LINE_KEY, skewed_keys
    )
    skewed_pairs = salted_left_join(
        filter_skewed(receipts),
        _filter_mismatches(amount_pairs, tolerance),
        amount_key,
        skewed_keys,
    )
    unskewed_pairs = exclude_skewed(receipts).join(
        exclude_skewed(invoiced), ORDER_LINE_KEY, "left"
    )
    return _filter_mismatches(unskewed_pairs, tolerance).unionByName(
        skewed_pairs.filter("difference is not null")
    )


def net_by_order_line(
    movements: DataFrame, invoices: DataFrame, as_of: date, tolerance: Decimal = CENT
) -> DataFrame:
    """Net receipts, returns and invoices per order line and compute the amount left to clear."""
    status = (
        F.when(F.col("invoices") == 0, "receipt_only")
        .when(F.col("movements") == 0, "invoice_only")
        .when(F.abs("amount_to_clear") <= F.lit(tolerance), "matched")
        .otherwise("different")
    )
    return (
        _filter_order_lines_as_of(
            union_receipts_and_invoices(movements, invoices), as_of
        )
        .groupBy(ORDER_LINE_KEY)
        .agg(
            _quantity("receipt_quantity").alias("receipt_quantity"),
            *totals("receipt_amount"),
            _quantity("invoice_quantity").alias("invoice_quantity"),
            *totals("invoice_amount"),
            F.count("receipt_amount").alias("movements"),
            F.count("invoice_amount").alias("invoices"),
        )
        .withColumn(
            "amount_to_clear", subtract_amounts("receipt_amount", "invoice_amount")
        )
        .withColumn("status", status)
        .drop("movements", "invoices")
    )


def find_uninvoiced_deliveries(
    movements: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Return what remains open of each day's deliveries after FIFO-matching invoices and returns.

    Receipts are pre-aggregated by day, so each window partition has at most one row per day.
    """
    is_delivery = (F.col("side") == RECEIPT) & (F.col("quantity") > 0)
    deliveries_and_returns = movements.filter(is_delivery | (F.col("side") == RETURN))
    # Invoices and returns are aggregated into one row per order line, with a null receipt date.
    daily_totals = (
        _filter_order_lines_as_of(
            union_tables(deliveries_and_returns, invoice_lines(invoices)), as_of
        )
        .groupBy(
            *ORDER_LINE_KEY,
            F.when(is_delivery, F.col("posting_date")).alias("receipt_date"),
        )
        .agg(_quantity("quantity").alias("quantity"), *totals("amount"))
    )
    fifo_window = Window.partitionBy(ORDER_LINE_KEY).orderBy(
        F.asc_nulls_first("receipt_date")
    )
    quantity_delta = F.expr(
        "if(receipt_date is null, -greatest(quantity, 0), quantity)"
    )
    open_quantity = F.least("quantity", F.sum(quantity_delta).over(fifo_window)).cast(
        TOTAL_QUANTITY_TYPE
    )
    open_amount = prorate(F.col("amount"), F.col("open_quantity"), F.col("quantity"))
    return (
        daily_totals.withColumn("open_quantity", open_quantity)
        .filter("receipt_date is not null and open_quantity > 0")
        .select(
            *ORDER_LINE_KEY,
            "receipt_date",
            F.col("quantity").alias("received_quantity"),
            "open_quantity",
            open_amount.alias("open_amount"),
            F.datediff(F.lit(as_of), "receipt_date").alias("age_days"),
        )
    )


def _filter_mismatches(pairs: DataFrame, tolerance: Decimal) -> DataFrame:
    difference = (F.col("receipt_amount") - or_zero("invoice_amount")).cast(TOTAL)
    return pairs.withColumn("difference", difference).filter(
        F.abs("difference") > F.lit(tolerance)
    )


def _filter_order_lines_as_of(df: DataFrame, as_of: date) -> DataFrame:
    return df.dropna(subset=["po", "po_line"]).filter(F.col("posting_date") <= as_of)


def _quantity(column: str) -> Column:
    return or_zero(F.sum(column)).cast(TOTAL_QUANTITY_TYPE)
