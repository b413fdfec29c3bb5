"""Propagation of period locks from a close to downstream jobs."""

import warnings
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.operators.journal.periods import lock_periods
from ledgerclose.plans.checklist import StepRunner
from ledgerclose.sources.folders import Folder
from ledgerclose.sources.master_data import MasterData
from ledgerclose.sources.record_log import RecordLog

_DATASET = "period_control"


def write_period_locks(
    runner: StepRunner,
    master: MasterData,
    closing_companies: DataFrame,
    year: int,
    periods: Sequence[int],
) -> None:
    """Write the period locks as the final step of a close.

    Warns if opening the next period removes an existing lock.
    """
    period_control = runner.step(
        _DATASET, lock_periods(master.companies, closing_companies, year, periods)
    )
    if reopened_count := period_control.filter("lifted_lock is not null").count():
        warnings.warn(
            f"This close reopened the next period of {reopened_count} companies; "
            f"see lifted_lock in {_DATASET}",
            stacklevel=3,
        )


class CompletedClose:
    """The output folder of a successfully completed close."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)
        step_log = RecordLog(self.folder / "steps")
        if not step_log or (step_log[-1]["step"], step_log[-1]["status"]) != (
            _DATASET,
            "finished",
        ):
            raise ValueError(f"{path} holds no finished close")
        self.inputs = step_log[-1]["inputs"]
        self._finished_at = step_log[-1]["at"]

    def __str__(self) -> str:
        return f"{self.folder.path} as of {self._finished_at}"

    def govern(self, master: MasterData) -> MasterData:
        """Return the master data with this close's locked and open periods merged in.

        A period locked in the master data stays locked unless the close removed that same lock.
        """
        schema = """company string, fiscal_year int, period int, locked_at timestamp_ntz,
            lifted_lock timestamp_ntz"""
        join_keys = ["company", "fiscal_year", "period"]
        master_periods = master.companies.select("company", F.inline("period_control"))
        close_periods = self.folder.read(_DATASET, schema).withColumnRenamed(
            "locked_at", "by_close"
        )
        locked_at = F.coalesce("by_close", F.nullif("locked_at", "lifted_lock")).alias(
            "locked_at"
        )
        sorted_periods = F.sort_array(
            F.collect_list(F.struct("fiscal_year", "period", locked_at))
        )
        merged = master_periods.join(close_periods, join_keys, "full")
        period_control = merged.groupBy("company").agg(
            sorted_periods.alias("period_control")
        )
        companies = master.companies.drop("period_control").join(
            period_control, "company", "left"
        )
        return replace(master, companies=companies)
