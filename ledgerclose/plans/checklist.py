"""Track completed steps so that a job can resume after an interruption."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from ledgerclose.session import run_concurrently
from ledgerclose.sources.folders import Folder
from ledgerclose.sources.record_log import RecordLog


class StepRunner:
    """Run a job's steps in one folder. Each writes one dataset and logs its status in ``steps``.

    ``inputs`` are the job's parameters and the fingerprint of its tables. A step that already
    finished with the same inputs is skipped. Any other step runs from scratch and overwrites its
    own dataset, so reruns are idempotent.
    """

    def __init__(self, folder: Folder, **inputs: Any) -> None:
        self._folder = folder
        self._inputs = {name: str(value) for name, value in inputs.items()}
        self._log = RecordLog(folder / "steps")

    def step(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` to dataset ``name`` unless the step already finished, then read it back."""
        if self._is_finished(name):
            return self._folder.read(name, df.schema).select(df.columns)
        self._record(name, "started")
        try:
            written_df = self._folder.write(name, df, partition_by)
        except Exception:
            self._record(name, "failed")
            raise
        self._record(name, "finished")
        return written_df

    def steps(self, **datasets: DataFrame) -> list[DataFrame]:
        """Run several independent steps concurrently."""
        actions = [partial(self.step, name, df) for name, df in datasets.items()]
        return run_concurrently(self._folder.spark, *actions)

    def _is_finished(self, name: str) -> bool:
        latest = next(
            (record for record in reversed(self._log) if record["step"] == name), {}
        )
        return latest.get("status") == "finished" and latest["inputs"] == self._inputs

    def _record(self, name: str, status: str) -> None:
        self._log.append(
            step=name, status=status, at=datetime.now(UTC), inputs=self._inputs
        )
