"""A durable log of started and finished runs, for jobs that perform multiple writes."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from tillbook.storage import files


@dataclass(frozen=True)
class Run:
    """A job run, with its target dates (`days`) and metadata for the next run (`notes`)."""

    number: int
    days: list[date]
    notes: dict[str, str]
    finished: bool = False


@dataclass(frozen=True)
class RunLog:
    """Tracks runs, numbered from 1, with two marker files each. Allows only one writer at a time."""

    spark: SparkSession
    folder: str

    def runs(self, after: int = 0) -> list[Run]:
        """Return all runs with a number greater than `after`, oldest first."""
        file_names = set(files.list_visible_names(self.spark, self.folder))
        return [
            self._read(number, file_names)
            for number in range(after + 1, _get_last_run_number(file_names) + 1)
        ]

    def last(self) -> Run:
        """Return the latest run, even if unfinished, or a finished run 0 if the log is empty."""
        file_names = set(files.list_visible_names(self.spark, self.folder))
        return (
            self._read(_get_last_run_number(file_names), file_names)
            if file_names
            else Run(0, [], {}, finished=True)
        )

    def begin(self, days: Iterable[date] = (), **notes: str) -> Run:
        """Record that a run is about to write `days`."""
        number = (
            _get_last_run_number(files.list_visible_names(self.spark, self.folder)) + 1
        )
        run = Run(number, sorted(days), notes)
        entry = {"days": [day.isoformat() for day in run.days], "notes": notes}
        files.create_text_file_atomically(
            self.spark, f"{self.folder}/{number}.begun", json.dumps(entry)
        )
        return run

    def finish(self, run: Run) -> None:
        """Record that all of the run's writes are complete."""
        files.create_text_file_atomically(
            self.spark, f"{self.folder}/{run.number}.finished", ""
        )

    def _read(self, number: int, file_names: set[str]) -> Run:
        entry = json.loads(files.read_text(self.spark, f"{self.folder}/{number}.begun"))
        days = [date.fromisoformat(day) for day in entry["days"]]
        return Run(number, days, entry["notes"], f"{number}.finished" in file_names)


def _get_last_run_number(file_names: Iterable[str]) -> int:
    return max((int(name.partition(".")[0]) for name in file_names), default=0)
