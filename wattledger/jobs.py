"""Registry of jobs and streams by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattledger.plans import (
    claims,
    estimates,
    fleet,
    ledgers,
    outages,
    price_documents,
    price_reports,
    prices,
    sensors,
    sheets,
    telemetry,
    trackers,
)
from wattledger.streaming import claim_plan as plan_streams
from wattledger.streaming import claims as claim_streams
from wattledger.streaming import prices as price_streams
from wattledger.streaming import telemetry as telemetry_streams
from wattledger.streaming.base import Stream

_JOB_MODULES = (
    fleet,
    prices,
    price_documents,
    price_reports,
    outages,
    claims,
    ledgers,
    sheets,
    trackers,
    telemetry,
    sensors,
    estimates,
    price_streams,
    claim_streams,
    plan_streams,
    telemetry_streams,
)

# Jobs are the public functions whose first parameter is `spark`; their steps take a `Run` instead.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and next(iter(inspect.signature(function).parameters)) == "spark"
}

STREAMS: dict[str, type[Stream]] = {
    stream.name: stream for stream in Stream.__subclasses__()
}
