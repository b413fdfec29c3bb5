"""Job discovery. A job is a function whose first two parameters are ``spark`` and ``data_dir``."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "operators.ledger.reports",
    "operators.journal.reports",
    "operators.closing.reports",
    "operators.assets.reports",
    "operators.currency.reports",
    "operators.subledger.reports",
    "operators.purchasing.reports",
    "operators.group.reports",
    "operators.controls.reports",
    "operators.analytics.reports",
    "plans.posting",
    "plans.open_items",
    "plans.adjustments",
    "plans.month_end",
    "plans.cycle",
    "plans.readiness",
    "plans.close",
    "plans.group_close",
    "plans.packages",
    "plans.replication",
    "plans.extracts",
    "streaming.balances",
    "streaming.documents",
    "streaming.settlement",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in ``JOB_MODULES`` order."""
    modules = (import_module(f"ledgerclose.{name}") for name in JOB_MODULES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
