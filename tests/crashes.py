"""Fault injection helpers that simulate a job crash at a given point in a partition overwrite."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from barlake.storage import files, partitioned

CRASH_POINTS = (
    "after staging",
    "while moving files",
    "before cleaning up",
    "while cleaning up",
)


class SimulatedCrash(Exception):
    pass


@contextmanager
def killed(point: str) -> Iterator[None]:
    original_apply = partitioned._apply

    def crash(*_):
        raise SimulatedCrash(point)

    def drop_partitions_and_crash(staged, stage, path, by):
        """Simulate the worst case: old partitions are deleted but new ones are not in place."""
        original_files = set(Path(path).glob(f"{by}=*/*.parquet"))
        original_apply(staged, stage, path, by)
        for partition in {file.parent for file in original_files if not file.exists()}:
            # Partitions emptied by the overwrite have already been moved out.
            if partition.exists():
                shutil.rmtree(partition)
        (Path(stage) / "applied").unlink()
        crash()

    def apply_and_crash(*args):
        original_apply(*args)
        crash()

    def partially_remove_and_crash(folder, first=None):
        """Delete all but the ready marker, then crash. Delete that too if passed as `first`."""
        if Path(folder.path).parent.name != "_staged":
            return
        shutil.rmtree(Path(folder.path, "rows"))
        for marker in {"applied", first} - {None}:
            Path(folder.path, marker).unlink()
        crash()

    target, attribute, replacement = {
        "after staging": (partitioned, "touch", crash),
        "while moving files": (partitioned, "_apply", drop_partitions_and_crash),
        "before cleaning up": (partitioned, "_apply", apply_and_crash),
        "while cleaning up": (
            files.ManagedFolder,
            "remove",
            partially_remove_and_crash,
        ),
    }[point]
    with patch.object(target, attribute, replacement):
        yield


def drop_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest commit to simulate a stream stopping between batch write and commit."""
    for commits_dir in Path(checkpoint_dir).rglob("commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        for file in commits_dir.glob(f"*{latest_commit.name}*"):
            file.unlink()
