"""Job input definitions: a topic of raw lines or a folder of export files.

Each includes the code file used to categorize its incidents; ``quoted`` enables quote-aware CSV parsing of that file.
"""

from __future__ import annotations

from dataclasses import dataclass

from blotter.sources.files import TextFolder


@dataclass(frozen=True)
class TopicSource:
    """A topic of raw lines, read up to offset ``until`` (exclusive) in batches of about ``step_messages``."""

    topic: str
    code_file: str
    quoted: bool = False
    until: int | None = None
    step_messages: int | None = None


@dataclass(frozen=True)
class FolderSource:
    """A folder of export files."""

    folder: TextFolder
    code_file: str
    quoted: bool = False
