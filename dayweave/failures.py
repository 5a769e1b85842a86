"""Helpers for non-fatal errors in a single feed, model or table, which a job reports before continuing."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

DATA_ERRORS = (PySparkException, Py4JJavaError, OSError)

# Spark's error conditions for a table that is missing or whose files cannot be decoded.
_READ_CONDITIONS = ("[PATH_NOT_FOUND", "[FAILED_READ_FILE")


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, without the stack trace that Spark appends."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def is_table_read_error(error: Exception) -> bool:
    """Return whether the error is due to missing or unreadable files, rather than values, the cluster or the job."""
    return any(condition in str(error) for condition in _READ_CONDITIONS)
