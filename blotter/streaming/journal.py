"""Write-ahead log of planned work, which makes retries deterministic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from blotter.storage import Location

PLAN_FILE = "plan.json"


@dataclass(frozen=True)
class JournalEntry:
    """A directory containing a plan and a marker for each completed step."""

    location: Location
    plan: dict

    def is_done(self, step: int = 0) -> bool:
        return (self.location / f"done-{step}").exists()

    def mark_done(self, step: int = 0) -> None:
        (self.location / f"done-{step}").make_folder()


class Journal:
    """A log of entries whose names must sort in creation order."""

    def __init__(self, location: Location):
        self.location = location
        self._written: list[Location] = []

    def last(self) -> JournalEntry | None:
        names = self.location.names()
        return self._read(names[-1]) if names else None

    def entry(self, name: str, make_plan: Callable[[], dict]) -> JournalEntry:
        """Return the named entry, creating it unless a previous attempt already did."""
        entry_dir = self.location / name
        if not entry_dir.exists():
            plan = make_plan()
            with entry_dir.appearing_whole() as staging:
                (staging / PLAN_FILE).write_json(plan)
            self._written.append(entry_dir)
        return self._read(name)

    def forget_earlier(self) -> None:
        """Delete all entries written by this instance except the latest."""
        while len(self._written) > 1:
            self._written.pop(0).discard()

    def _read(self, name: str) -> JournalEntry:
        return JournalEntry(
            self.location / name, (self.location / name / PLAN_FILE).read_json()
        )
