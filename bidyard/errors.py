"""Exceptions for job failures that the user can fix."""


class JobError(Exception):
    """A job cannot continue. No output from the failed step has been published."""


class MissingInputError(JobError):
    """A required table or column is missing."""


class TableIntegrityError(JobError):
    """A table has repeated ids or empty required columns, so its rows cannot even be named."""


class ConcurrentWriteError(JobError):
    """Another job has published to the same directory since this job opened it."""


class MergeConflictError(JobError):
    """Two jobs have made conflicting changes to the same stored rows."""
