"""Column expressions for deriving run status and formatting runs for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from takebook.functions.text import concat_text, shortest_decimal, map_lookup
from takebook.functions.times import format_utc

SUCCEEDED = "succeeded"
FAILED = "failed"
PREFLIGHT_ONLY = "preflight_only"

# Display strings for the run viewer.
STATUS_LABELS = {
    SUCCEEDED: "Succeeded",
    FAILED: "Failed",
    PREFLIGHT_ONLY: "Preflight only",
}
UNKNOWN_STATUS = "Unknown"
UNKNOWN_TIME = "Unknown timestamp"
NO_VALUE = "—"
NO_WARNINGS = "No warnings."
NO_PAYLOAD = '{"note":"No API payload for this run."}'


def run_status(
    has_task: Column, has_request_failed: Column, has_task_failed: Column
) -> Column:
    """Derive the run status. Success takes precedence over failure; a run with neither is preflight only."""
    return (
        when(has_task, SUCCEEDED)
        .when(has_request_failed | has_task_failed, FAILED)
        .otherwise(PREFLIGHT_ONLY)
    )


def status_label(status: Column) -> Column:
    """Return the display label for a status, falling back to the raw value, or `UNKNOWN_STATUS` if null."""
    return coalesce(map_lookup(status, STATUS_LABELS), status, lit(UNKNOWN_STATUS))


def created_text(created_at: Column) -> Column:
    """Format a run's creation time in UTC with second precision."""
    return coalesce(format_utc(created_at, "yyyy-MM-dd HH:mm:ss"), lit(UNKNOWN_TIME))


def format_trim_range(start: Column, duration: Column) -> Column:
    """Format a trim range, e.g. '1.2s for 5s'. Return null if either input is null."""
    return concat_text(
        shortest_decimal(start), "s for ", shortest_decimal(duration), "s"
    )


def build_file_url(run_id: Column, file_name: Column | str) -> Column:
    """Build the URL path that serves a file from a run."""
    return concat_text("/runs/", run_id, "/", file_name)
