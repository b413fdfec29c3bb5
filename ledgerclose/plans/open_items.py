"""Clearing and incremental loading of customer and supplier open items."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.defaults import CLOSING_YEAR, FIRST_JOURNAL_YEAR
from ledgerclose.functions.fiscal import period_end
from ledgerclose.functions.money import signed, total
from ledgerclose.operators.generic.joins import union_tables
from ledgerclose.operators.subledger.clearing import (
    apply_clearing,
    compute_clearing_status,
)
from ledgerclose.operators.subledger.items import filter_uncleared
from ledgerclose.sources.books import Books
from ledgerclose.sources.folders import Folder, materialize, resolve_output_folder
from ledgerclose.sources.keyed_table import KeyedTable
from ledgerclose.sources.schemas import SCHEMAS

YEARLY_CUTOFFS = tuple(
    period_end(year) for year in range(FIRST_JOURNAL_YEAR, CLOSING_YEAR + 2)
)


def clear_open_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clear open invoices against the payments that reference them, within company tolerances.

    Appends this run's clearing decisions to ``decisions`` and returns them. Items are upserted into
    the ``items`` table with their clearing dates. Later runs process only new items and those still
    open in that table.
    """
    books = Books(spark, data_dir)
    folder = resolve_output_folder(spark, output, "clear_open_items")
    table = KeyedTable(folder / "items", SCHEMAS["subledger_items"], ["item_id"])
    new_items = books["subledger_items"].join(table.read(), "item_id", "left_anti")
    items = union_tables(filter_uncleared(table.read()), new_items)
    run_id = table.next_version
    decisions = folder.write(
        f"decisions/run={run_id}", compute_clearing_status(items, books["companies"])
    )
    table.merge(run_id, apply_clearing(items, decisions))
    return decisions


def subledger_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[date] = YEARLY_CUTOFFS,
) -> DataFrame:
    """Incrementally load the open-item table up to each cutoff and archive cleared items.

    Each load picks up all items missing from the stored tables, including backdated ones.
    Previously loaded cutoffs are skipped; if none is new and the source items have changed, the
    latest is reloaded. Returns the item counts and open amount for each cutoff.
    """
    books = Books(spark, data_dir)
    source_fingerprint = books.fingerprint("subledger_items")
    store = OpenItemStore(resolve_output_folder(spark, output, "subledger_update"))
    for cutoff in sorted(cutoffs):
        if cutoff not in store.cutoffs or cutoff == max(cutoffs):
            store.load(books["subledger_items"], cutoff, source_fingerprint)
    return store.history(cutoffs)


class OpenItemStore:
    """Store for the ``open_items`` table and its ``cleared_items`` archive, partitioned by load."""

    SCHEMA = f"{SCHEMAS['subledger_items']}, added_by int"

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self.open_items = KeyedTable(folder / "open_items", self.SCHEMA, ["item_id"])

    @property
    def cutoffs(self) -> list[date]:
        """The cutoff of each committed load, indexed by its zero-based load ID."""
        return [
            date.fromisoformat(commit["cutoff"]) for commit in self.open_items.commits
        ]

    def cleared_items(self) -> DataFrame:
        cleared = self._folder.read("cleared_items", f"{self.SCHEMA}, removed_by int")
        return cleared.filter(F.col("removed_by") < len(self.cutoffs))

    def load(self, items: DataFrame, cutoff: date, source: list[str]) -> None:
        """Apply the postings and clearings up to the cutoff that no earlier load has applied."""
        loaded_cutoffs = self.cutoffs
        if loaded_cutoffs and cutoff <= loaded_cutoffs[-1]:
            if cutoff not in loaded_cutoffs:
                raise ValueError(
                    f"Cannot load up to {cutoff} after loading up to {loaded_cutoffs[-1]}"
                )
            if (
                cutoff < loaded_cutoffs[-1]
                or self.open_items.commits[-1].get("source") == source
            ):
                return
        load_id = len(loaded_cutoffs)
        is_cleared = F.col("cleared_on") <= cutoff
        existing_items = self.open_items.read().selectExpr(
            "item_id", "added_by", "true as is_open"
        )
        if loaded_cutoffs:
            existing_items = union_tables(
                existing_items, self.cleared_items().select("item_id", "added_by")
            )
        changed_items = materialize(
            items.filter(F.col("posting_date") <= cutoff)
            .join(existing_items, "item_id", "left")
            .filter(F.isnull("added_by") | (F.col("is_open") & is_cleared))
            .fillna(load_id, ["added_by"])
            .drop("is_open")
        )
        # Merge last, because its commit marks the load as complete.
        self._folder.write(
            f"cleared_items/removed_by={load_id}", changed_items.filter(is_cleared)
        )
        self.open_items.merge(
            load_id, changed_items, is_cleared, cutoff=cutoff, source=source
        )

    def history(self, cutoffs: Sequence[date]) -> DataFrame:
        """Return added, removed and open items per requested cutoff, company and party type."""
        latest_load_by_cutoff = {
            cutoff: load_id for load_id, cutoff in enumerate(self.cutoffs)
        }
        cutoff_by_load = F.lit(self.cutoffs)
        report_cutoffs = sorted(set(cutoffs))
        open_snapshots = [
            self.open_items.read(latest_load_by_cutoff[cutoff])
            .select("company", "party_type", "added_by", signed().alias("open"))
            .withColumn("cutoff", F.lit(cutoff))
            for cutoff in report_cutoffs
        ]
        # Repeat cleared items for all later cutoffs so that their company stays in the history.
        removed_counts = (
            self.cleared_items()
            .withColumn("removed_at", cutoff_by_load[F.col("removed_by")])
            .groupBy("company", "party_type", "added_by", "removed_at")
            .agg(F.count("*").alias("items"))
            .withColumn("cutoff", F.explode(F.lit(report_cutoffs)))
            .filter("cutoff >= removed_at")
        )
        return (
            union_tables(removed_counts, *open_snapshots)
            .withColumn("added_at", cutoff_by_load[F.col("added_by")])
            .groupBy("cutoff", "company", "party_type")
            .agg(
                F.expr("sum(if(added_at = cutoff, coalesce(items, 1), 0)) as added"),
                F.expr("sum(if(removed_at = cutoff, items, 0)) as removed"),
                F.count("open").alias("open_items"),
                total("open").alias("open_amount"),
            )
        )
