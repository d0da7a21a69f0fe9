"""Job results: the processed rows and their counters."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.run import Run

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobReport:
    """A job's result. `rows` reads committed output, so using it does not recompute the job."""

    rows: DataFrame
    counters: dict[str, int]


def log_counters(run: Run, **counters: int) -> None:
    """Log the counters of a finished run or step."""
    logger.info("%s finished: %s", run.id, counters)


def report(run: Run, rows: DataFrame, **counters: int) -> JobReport:
    """Log a finished job's counters and return them with its rows."""
    log_counters(run, **counters)
    return JobReport(rows, counters)


def count_where(rows: DataFrame, **conditions: Column | str) -> dict[str, int]:
    """Count the rows matching each condition in a single pass."""
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return rows.agg(*counts).first().asDict()
