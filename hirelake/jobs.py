"""Job registry, keyed by name. A job is a public function that takes ``(spark, source, ...)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from hirelake.models import employers, forecast, occupations, postings
from hirelake.plans import extracts, incremental, load, maintenance, publish, refresh
from hirelake.quality import drift, integrity, previews, profiles
from hirelake.reports import (
    benefits,
    companies,
    dashboard,
    market,
    pay,
    sketches,
    skills,
    trends,
)
from hirelake.streaming import bronze as bronze_streams
from hirelake.streaming import headcounts as headcount_streams
from hirelake.streaming import postings as posting_streams

Job = Callable[..., DataFrame]

_MODULES = (
    *(refresh, maintenance, load, publish, incremental, extracts),
    *(bronze_streams, posting_streams, headcount_streams),
    *(previews, profiles, integrity, drift),
    *(dashboard, market, pay, skills, benefits, companies, trends, sketches),
    *(postings, employers, occupations, forecast),
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    def is_job(member: object) -> bool:
        if not inspect.isfunction(member) or member.__module__ != module.__name__:
            return False
        signature = inspect.signature(member)
        return (
            list(signature.parameters)[:2] == ["spark", "source"]
            and signature.return_annotation is DataFrame
        )

    return {
        name: member
        for name, member in vars(module).items()
        if not name.startswith("_") and is_job(member)
    }


JOBS = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}
