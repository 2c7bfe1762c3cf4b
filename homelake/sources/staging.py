"""Apply staged changes to a table so that a failure or interruption never loses data.

New files are first written in full, in their final layout, to ``_staged`` next to the table. The change is then
recorded and committed through renames. If the commit is interrupted, the next writer completes it. Replaced files move
to ``_retired`` next to the table. The library never deletes them, so use a retention policy to clean them up.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import chain

from homelake.sources.storage import Folder

_STAGED = "_staged"
_RETIRED = "_retired"
_RENAME_THREADS = 16


@dataclass(frozen=True)
class TableChange:
    """A pending table change: ``new`` files to add, paths to ``retire`` and marker files (``marks``) to write.

    An empty path in ``retire`` refers to the whole table.
    """

    new: Folder
    retire: list[str] = field(default_factory=list)
    marks: dict[str, str] = field(default_factory=dict)


@contextmanager
def staged_change(table: Folder) -> Iterator[TableChange]:
    """Yield a ``TableChange`` to populate and commit it on exit. If the block raises, the table is unchanged."""
    recover(table)
    with table.beside(_STAGED).staging() as staging_dir:
        change = TableChange(staging_dir / "new")
        yield change
        staging_dir.mark(
            "PLAN", json.dumps({"retire": change.retire, "marks": change.marks})
        )
        staging_dir.mark("READY")
        _apply_staged_change(staging_dir, table)


def recover(table: Folder) -> None:
    """Complete any staged change whose commit was interrupted."""
    staging_root = table.beside(_STAGED)
    for entry in staging_root.entries():
        staging_dir = staging_root / entry.name
        if staging_dir.has("READY") and not staging_dir.has("DONE"):
            _apply_staged_change(staging_dir, table)


def _apply_staged_change(staging_dir: Folder, table: Folder) -> None:
    """Commit a staged change. Each step is idempotent because it skips files that have already been moved."""
    plan = json.loads(staging_dir.text_of("PLAN"))
    retired_dir = table.beside(_RETIRED) / staging_dir.path.rpartition("/")[2]

    def retire_path(path: str) -> None:
        if table.has(path):
            (table / path).move_to(retired_dir / path)

    def publish_path(path: str) -> list[str]:
        """Move a staged file or directory into the table. If the target exists, return the child paths to move."""
        source = staging_dir / f"new{path}"
        target = table / path.lstrip("/")
        if target.exists():
            return [
                f"{path}/{entry.name}"
                for entry in source.entries()
                if entry.name != "_SUCCESS"
            ]
        source.move_to(target)
        return []

    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        if not staging_dir.has("CLEARED"):
            list(pool.map(retire_path, plan["retire"]))
            staging_dir.mark("CLEARED")
        pending = [""] if staging_dir.has("new") else []
        while pending:
            pending = list(chain.from_iterable(pool.map(publish_path, pending)))
    for name, text in plan["marks"].items():
        table.mark(name, text)
    staging_dir.mark("DONE")
