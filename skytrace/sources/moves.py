"""Commit multiple renames as one operation that a later run can resume after an interruption."""

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from skytrace.sources import files


@dataclass(frozen=True)
class RenameLog:
    """A write-ahead log of renames in ``folder``. An entry is committed once it is visible."""

    spark: SparkSession
    folder: str

    def commit(self, moves: Iterable[tuple[str, str]]) -> None:
        """Commit a log entry of (source, target) renames. The targets must not exist."""
        entry = [
            [files.qualify_path(self.spark, path) for path in move] for move in moves
        ]
        files.write_marker(
            self.spark, f"{self.folder}/pending", uuid.uuid4().hex, json.dumps(entry)
        )

    def carry_out(self) -> bool:
        """Apply all outstanding renames; return whether any log entry was pending."""
        pending = files.list_visible_entries(self.spark, f"{self.folder}/pending")
        for name in pending:
            entry_path = f"{self.folder}/pending/{name}"
            moves = json.loads(files.read_text(self.spark, entry_path))
            for source, target in [*moves, (entry_path, f"{self.folder}/done/{name}")]:
                self._move_once(source, target)
        return bool(pending)

    def _move_once(self, source: str, target: str) -> None:
        """Rename idempotently, since an earlier run or a concurrent job may already have done so."""
        try:
            files.move(self.spark, source, target)
        except (OSError, Py4JJavaError):
            if not files.exists(self.spark, target):
                raise
