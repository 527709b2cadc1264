"""Every batch and streaming job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from draftwise.plans import (
    activity,
    catalog,
    exports,
    matches,
    neighbors,
    players,
    requests,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]
