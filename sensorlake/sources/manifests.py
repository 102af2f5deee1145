"""Manifests that track a file-backed table's live directories, updated by atomic commits.

Opening a table takes one listing and one small file read, regardless of the number of writes.
"""

from __future__ import annotations

import json
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from threading import RLock

from sensorlake.sources.folders import Location

COMMITS_DIR = "commits"

# How long readers may keep using files after a later commit has superseded them.
READER_GRACE_SECONDS = 3600

_MANIFEST_FILE = "manifest.json"
_MANIFESTS_TO_RETAIN = 16
_SUPERSEDED_MARKER = "_SUPERSEDED"

# Per-table locks, and data superseded by this process's commits as (time, folder, pattern).
_LOCKS: dict[str, RLock] = defaultdict(RLock)
_PENDING_DELETES: dict[str, list[tuple[float, str, str | None]]] = defaultdict(list)


@dataclass(frozen=True)
class Part:
    """A set of day partitions in a directory containing rows from writes up to ``write_no``."""

    folder: str
    write_no: int
    days: Sequence[str]
    is_whole_folder: bool = True

    def pattern(self, city_key: str = "*") -> str:
        return f"city_key={city_key}/day={{{','.join(self.days)}}}"


@dataclass(frozen=True)
class Manifest:
    """A table's live parts. ``marks`` holds the ingestion high-water mark of each named source.

    ``lineage`` changes whenever the table is replaced, telling incremental consumers to start over.
    """

    lineage: str = ""
    write_no: int = 0
    parts: Sequence[Part] = ()
    marks: Mapping[str, int] = field(default_factory=dict)


def count_parts_per_day(parts: Iterable[Part]) -> Counter[str]:
    return Counter(day for part in parts for day in part.days)


def filter_parts_by_days(parts: Iterable[Part], days: Container[str]) -> list[Part]:
    return _filter_part_days(parts, lambda _, day: day in days)


def find_overlapping_parts(parts: Sequence[Part]) -> list[Part]:
    """Filter parts to the days that appear in more than one part."""
    return filter_parts_by_days(
        parts, {day for day, count in count_parts_per_day(parts).items() if count > 1}
    )


def subtract_parts(parts: Iterable[Part], others: Iterable[Part]) -> list[Part]:
    excluded = {(other.folder, day) for other in others for day in other.days}
    return _filter_part_days(
        parts, lambda part, day: (part.folder, day) not in excluded
    )


def _filter_part_days(
    parts: Iterable[Part], predicate: Callable[[Part, str], bool]
) -> list[Part]:
    filtered_parts = []
    for part in parts:
        if days := [day for day in part.days if predicate(part, day)]:
            is_whole_folder = part.is_whole_folder and len(days) == len(part.days)
            filtered_parts.append(
                replace(part, days=days, is_whole_folder=is_whole_folder)
            )
    return filtered_parts


class CommitLog:
    """Versioned manifests for the table at ``root``. The latest defines its current state."""

    def __init__(self, root: Location):
        self._root = root
        self._folder = root / COMMITS_DIR

    def latest(self) -> Manifest:
        return self._read(self._last_number())

    def commit(self, update_fn: Callable[[Manifest], Manifest | None]) -> bool:
        """Apply ``update_fn`` to the latest manifest and commit the result, retrying on conflict.

        If ``update_fn`` returns None, abort the commit and return False.
        """
        with _LOCKS[self._root.path]:
            while True:
                version = self._last_number()
                current = self._read(version)
                if (updated := update_fn(current)) is None:
                    return False
                if self._folder.publish(
                    _format_commit_name(version + 1),
                    _MANIFEST_FILE,
                    json.dumps(asdict(updated)),
                ):
                    break
            (
                self._folder / _format_commit_name(version + 1 - _MANIFESTS_TO_RETAIN)
            ).remove_if_made_here()
            self._retire(subtract_parts(current.parts, updated.parts), updated)
            self.free(READER_GRACE_SECONDS)
        return True

    def free(self, grace_seconds: float) -> None:
        """Delete files this process wrote and then superseded at least ``grace_seconds`` ago."""
        with _LOCKS[self._root.path]:
            pending_deletes = _PENDING_DELETES[self._root.path]
            while (
                pending_deletes
                and pending_deletes[0][0] <= time.monotonic() - grace_seconds
            ):
                _, folder, pattern = pending_deletes.pop(0)
                (self._root / folder).remove_if_made_here(pattern)

    def superseded(self) -> list[str]:
        """Return the paths of superseded directories that have not been deleted yet."""
        live_parts = {part.folder: part for part in self.latest().parts}
        paths = []
        for name in self._root.names():
            folder = self._root / name
            if name not in live_parts and (folder / _SUPERSEDED_MARKER).exists():
                paths.append(folder.path)
            elif name in live_parts and not live_parts[name].is_whole_folder:
                live_days = {f"day={day}" for day in live_parts[name].days}
                city_dirs = [folder / city for city in folder.names() if "=" in city]
                paths += [
                    f"{c.path}/{day}"
                    for c in city_dirs
                    for day in c.names()
                    if day not in live_days
                ]
        return paths

    def _retire(self, parts: Iterable[Part], manifest: Manifest) -> None:
        live_folders = {part.folder for part in manifest.parts}
        for part in parts:
            if part.folder not in live_folders:
                (self._root / f"{part.folder}/{_SUPERSEDED_MARKER}").make_folder()
            pattern = part.pattern() if part.folder in live_folders else None
            _PENDING_DELETES[self._root.path].append(
                (time.monotonic(), part.folder, pattern)
            )

    def _last_number(self) -> int:
        return int(next(filter(str.isdigit, self._folder.names_backwards()), 0))

    def _read(self, version: int) -> Manifest:
        if not version:
            return Manifest()
        fields = json.loads(
            (
                self._folder / f"{_format_commit_name(version)}/{_MANIFEST_FILE}"
            ).read_text()
        )
        return Manifest(
            **fields | {"parts": [Part(**part) for part in fields["parts"]]}
        )


def _format_commit_name(version: int) -> str:
    return f"{version:010d}"
