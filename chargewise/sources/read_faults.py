"""Tells a table that can't be read from a cluster that failed while reading it.

Spark names the cause of an error by its condition.  Some conditions speak of the
table: a missing path, a damaged file, a column of another type.  Everything else,
such as lost executors, full disks or a store that doesn't answer, says nothing
about the table, and the job should be run again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.errors import PySparkException

#: First part of the conditions that speak of a table or its files.
TABLE_CONDITIONS = frozenset({
    "CANNOT_READ_FILE_FOOTER",
    "DATA_SOURCE_NOT_FOUND",
    "FAILED_READ_FILE",
    "MALFORMED_RECORD_IN_PARSING",
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "UNSUPPORTED_DATA_TYPE_FOR_DATASOURCE",
})
#: Errors of other libraries that speak of the location: no such file, no right to read it, not a valid path.
LOCATION_ERRORS = ("FileNotFoundException", "AccessControlException", "AccessDeniedException", "UnsupportedFileSystemException", "URISyntaxException")
#: Java packages and names of errors that come from the way to the files, not from the files.
PASSING_ERRORS = ("java.net.", "javax.net.", "java.nio.channels.", "java.util.concurrent.", "java.io.InterruptedIOException", "java.lang.OutOfMemoryError")


def _java_causes(error: Exception) -> Iterator:
    """The Java exceptions behind an error, from the outermost to the root."""
    cause = error.java_exception if isinstance(error, Py4JJavaError) else getattr(error, "_origin", None)
    for _ in range(50):  # a chain that leads back to itself ends here
        if cause is None:
            return
        yield cause
        cause = cause.getCause()


def table_fault(error: Exception) -> str | None:
    """The condition by which ``error`` blames the table, or None if it doesn't."""
    conditions = [error.getCondition()] if isinstance(error, PySparkException) else []
    for cause in _java_causes(error):
        name = cause.getClass().getName()
        if name.endswith(LOCATION_ERRORS):
            return name.rsplit(".", 1)[-1]
        if name.startswith(PASSING_ERRORS):
            return None
        try:
            conditions.append(cause.getCondition())
        except Py4JError:  # not one of Spark's own exceptions
            continue
    return next((name for name in conditions if name and name.split(".")[0] in TABLE_CONDITIONS), None)


def repeat_if_cluster_fails[Result](job: Callable[[], Result], attempts: int = 3) -> Result:
    """Run ``job`` until it ends or fails because of a table; other failures are raised at the last attempt."""
    for attempt in range(1, attempts + 1):
        try:
            return job()
        except (PySparkException, Py4JJavaError) as error:
            if attempt == attempts or table_fault(error):
                raise
    raise ValueError("attempts must be at least 1")
