"""A commit log that records a table's writes as sequentially numbered files.

Streaming jobs add a commit per batch, so commits are loaded lazily to keep restart cost nearly
constant as the log grows.
"""

import json
from dataclasses import asdict, dataclass, replace
from itertools import chain, count, takewhile
from urllib.parse import quote

from pyspark.sql.types import StructType

from coverlake.sources.folders import Folder


@dataclass(frozen=True)
class Commit:
    """Metadata for one write, including its operation type, data location and load label."""

    kind: str
    files: str | None
    schema_json: str
    keys: list[str]
    label: str | None = None
    indexed: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))


class CommitLog:
    """A sequence of commits, indexed by an intent marker written before each labelled commit.

    Legacy logs begin with commits that are not ``indexed``. Those are scanned sequentially.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._length = 0
        self._known: dict[int, Commit] = {}

    def __len__(self) -> int:
        """Return the commit count, using exponential search to discover new commits."""
        length, step = self._length, 1
        while step:
            if self._holds(_commit_name(length + step - 1)):
                length, step = length + step, 2 * step
            else:
                step //= 2
        self._length = length
        return length

    def __getitem__(self, position: int) -> Commit:
        if position not in self._known:
            self._known[position] = Commit(
                **self.folder.read_json(_commit_name(position))
            )
        return self._known[position]

    def append(self, commit: Commit) -> None:
        position = len(self)
        commit = replace(commit, indexed=True)
        if commit.label is not None:
            marker_name = _intent_marker_name(
                commit.label, len(self._announced(commit.label))
            )
            self.folder.publish_json(marker_name, {"position": position})
        self.folder.publish_json(_commit_name(position), asdict(commit))
        self._known[position] = commit

    def position_of(self, label: str | None) -> int | None:
        """Return the position of the commit with this label, or None if it was never committed."""
        if label is None:
            return None
        length = len(self)
        candidates = (
            position for position in self._announced(label) if position < length
        )
        unindexed = takewhile(
            lambda position: not self[position].indexed, range(length)
        )
        return next(
            (pos for pos in chain(candidates, unindexed) if self[pos].label == label),
            None,
        )

    def _announced(self, label: str) -> list[int]:
        marker_names = takewhile(
            self._holds, (_intent_marker_name(label, n) for n in count())
        )
        return [self.folder.read_json(name)["position"] for name in marker_names]

    def _holds(self, name: str) -> bool:
        return (self.folder / name).exists()


def _commit_name(position: int) -> str:
    return f"{position:08d}.json"


def _intent_marker_name(label: str, attempt: int) -> str:
    return f"label-{quote(label, safe='')}.{attempt}.json"
