"""Exceptions that abort a load."""

from pyspark.sql import DataFrame


class LoadError(RuntimeError):
    """A job was aborted because its input or output failed validation."""


class EmptyExtractError(LoadError):
    """The source returned no rows, so the target was left unchanged."""


class SchemaMismatchError(LoadError):
    """The column count, names or types do not match the declared schema."""


class VerificationError(LoadError):
    """The data read back from a table does not match what was written."""


class UnfinishedCrawlError(LoadError):
    """Some accounts were not fully crawled. `report` holds the outcome of every crawl."""

    def __init__(self, message: str, report: DataFrame) -> None:
        super().__init__(message)
        self.report = report
