"""Coded failures raised by the jobs.

Each error carries a stable ``code`` so schedulers and alerting can branch on it without
parsing the message.
"""

from __future__ import annotations

RAW_DATA_EMPTY = "RAW_DATA_EMPTY"
PROCESSED_DATA_EMPTY = "PROCESSED_DATA_EMPTY"
QUALITY_CRITICAL_FAILURE = "QUALITY_CRITICAL_FAILURE"
NO_SHARED_FOLDER = "NO_SHARED_FOLDER"


class OrderLakeError(RuntimeError):
    """A job failure with a machine-readable code."""

    def __init__(self, code: str, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


class QualityGateError(OrderLakeError):
    """Raised after the report is written when one or more critical checks failed."""

    def __init__(self, failed: list[str]):
        super().__init__(
            QUALITY_CRITICAL_FAILURE,
            "critical checks not met: " + ", ".join(failed),
        )
        self.failed = list(failed)
