"""Exceptions that abort a job. Outside strict mode, invalid rows are dead-lettered instead of raising."""


class JobError(Exception):
    """Base class for job failures with a user-facing message."""


class FeedError(JobError):
    """A feed cannot be read because its file or a required column is missing."""


class NotStoredError(JobError):
    """A table, snapshot or model has not been written yet."""


class RejectedRowsError(JobError):
    """A strict load met rows that break the contract, and wrote nothing."""


class SchemaConflictError(JobError):
    """A batch contains a known column with a conflicting data type or name spelling."""


class StageOrderError(JobError):
    """A stage was started before its upstream stages had completed."""


class UnknownContractError(JobError):
    """No contract is registered under the requested version."""


class UnsafeOutputError(JobError):
    """Writing to this path would overwrite data other than previous job output."""
