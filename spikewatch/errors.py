"""Exceptions raised by spikewatch jobs."""

from __future__ import annotations

import textwrap
from collections.abc import Iterable, Sequence
from typing import NamedTuple


class SpikewatchError(Exception):
    """Base class for all spikewatch exceptions."""


class SettingsError(SpikewatchError, ValueError):
    """A setting is unknown or out of range."""


class SchemaError(SpikewatchError, ValueError):
    """A required column is missing or has the wrong type."""


class WriteConflictError(SpikewatchError):
    """The destination is not in the state required by the write mode. Nothing was changed."""


class BatchFailure(NamedTuple):
    batch_name: str
    stage: str
    cause: str

    def __str__(self) -> str:
        return f"batch {self.batch_name} failed in stage {self.stage}: {textwrap.shorten(self.cause, 300)}"


class BatchesFailedError(SpikewatchError):
    """One or more batches failed. Raised after all other batches have been processed and written."""

    def __init__(self, failures: Sequence[BatchFailure]):
        super().__init__("\n".join(map(str, failures)))
        self.failures = tuple(failures)


class MissingModelsError(BatchesFailedError):
    """Some metrics have no model compatible with their features. No scores were written for their batches."""


class AlertsFoundError(BatchesFailedError):
    """Batches with ``fail_on_alert`` triggered alerts. Their messages were still written."""

    def __init__(self, batch_names: Iterable[str]):
        super().__init__(
            [
                BatchFailure(name, "notify", "it alerts and is set to fail then")
                for name in sorted(batch_names)
            ]
        )
