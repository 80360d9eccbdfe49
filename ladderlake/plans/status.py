"""Record whether a scheduled run passed its quality gate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, sort_array, struct

from ladderlake.quality.gates import get_failure_messages
from ladderlake.runlog import log
from ladderlake.sources.exports import write_json


def write_gate_status(checks: DataFrame, path: str) -> bool:
    """Write the run's ``status`` and checks as one JSON record. Return True if all checks passed."""
    failures = get_failure_messages(checks)
    for failure in failures:
        log.error("Quality check failed: %s", failure)
    status = lit("failed" if failures else "passed").alias("status")
    write_json(
        checks.agg(status, sort_array(collect_list(struct("*"))).alias("checks")), path
    )
    return not failures
