"""The error of a job that finishes every table it can before it fails."""

from __future__ import annotations

from pyspark.sql import DataFrame


class IngestFailed(RuntimeError):
    """Some tables could not be read or loaded; ``report`` has the outcome of every table."""

    def __init__(self, errors: dict[str, Exception], report: DataFrame):
        super().__init__("; ".join(f"{table}: {str(err).splitlines()[0] if str(err) else type(err).__name__}" for table, err in errors.items()))
        self.tables, self.report = list(errors), report
