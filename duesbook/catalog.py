"""Job registry. A job is a public function whose first parameters are ``spark, data_dir``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from duesbook.models import (
    anomalies,
    communities,
    forecast,
    lapse,
    segments,
    suggestion,
)
from duesbook.plans import (
    advices,
    audits,
    books,
    estimates,
    explain,
    members,
    payouts,
    quality,
    reports,
    retention,
    scenarios,
    stages,
    updates,
    variants,
)
from duesbook.streaming import members as member_streams
from duesbook.streaming import payments as payment_streams
from duesbook.streaming import statement as statement_stream

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(value).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS_BY_TOPIC = {
    "Payouts": discover_jobs(payouts, advices),
    "Members": discover_jobs(members),
    "Edits after the snapshot": discover_jobs(updates),
    "Older and trial rules": discover_jobs(variants, scenarios),
    "Audits": discover_jobs(audits),
    "Data quality": discover_jobs(quality, books),
    "Reports": discover_jobs(reports, retention, estimates),
    "Models": discover_jobs(
        lapse, forecast, suggestion, segments, anomalies, communities
    ),
    "Streams": discover_jobs(statement_stream, member_streams, payment_streams),
    "Steps of a run": discover_jobs(stages, explain),
}

JOBS = {name: job for jobs in JOBS_BY_TOPIC.values() for name, job in jobs.items()}
