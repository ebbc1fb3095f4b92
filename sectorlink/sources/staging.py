"""Staged writes: tasks write files to a staging directory, then all or none are published."""

import json
import posixpath
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyarrow import fs

from sectorlink.sources.task_files import resolve_filesystem

# Lists each published file with its row count. It is archived first and published last, so its
# presence marks the folder as complete.
MANIFEST_FILE = "_MANIFEST.json"

_DIR_RENAME_FILESYSTEMS = ("local", "hdfs")


class StagedFile(NamedTuple):
    """A staged file: its future ``name`` within the folder, and where it lies until then."""

    name: str
    path: str
    n_rows: int


class StagedWrite:
    """A single write to a folder that replaces existing files matching ``replace_pattern``.

    Replaced files are not deleted but archived in a new subfolder of ``superseded``, which must be
    on the same file system. Other files in the folder are left untouched. A ``partial`` write
    updates an earlier complete write, and only lists or modifies the subfolders it has files for.
    """

    def __init__(
        self, folder: str, replace_pattern: str, superseded: str, partial: bool = False
    ):
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        self._folder = folder
        self._replaced = re.compile(replace_pattern)
        self._partial = partial
        self._staging = f"{folder}/_staging-{run_id}"
        self._aside = f"{superseded}/{run_id}"

    def stage(self, name: str, content: bytes, n_rows: int) -> StagedFile:
        """Write a file to a unique staging path, so that attempts of the same task never collide."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name a file within the folder")
        filesystem, staging_dir = resolve_filesystem(self._staging)
        staged_file = StagedFile(
            name, f"{staging_dir}/{uuid.uuid4().hex}.draft", n_rows
        )
        filesystem.create_dir(staging_dir)
        with filesystem.open_output_stream(staged_file.path) as stream:
            stream.write(content)
        return staged_file

    def publish(self, staged_files: Sequence[StagedFile]) -> None:
        """Archive superseded files and move the staged files into place, rolling back on failure."""
        row_counts = {staged.name: staged.n_rows for staged in sorted(staged_files)}
        if len(row_counts) < len(staged_files):
            raise ValueError(
                "The rows of one file must come to one task, next to each other"
            )
        filesystem, root = resolve_filesystem(self._folder)
        manifest_entries = (
            self._kept(filesystem, root, row_counts) | row_counts
            if self._partial
            else row_counts
        )
        content = json.dumps(manifest_entries, indent=0, sort_keys=True).encode()
        manifest = self.stage(MANIFEST_FILE, content, len(manifest_entries))
        _, archive_dir = resolve_filesystem(self._aside)
        stale_names = self._superseded(filesystem, root, row_counts)
        archive_moves = [
            (f"{root}/{name}", f"{archive_dir}/{name}") for name in stale_names
        ]
        publish_moves = [
            (staged.path, f"{root}/{staged.name}")
            for staged in [*staged_files, manifest]
        ]
        _move_files_with_rollback(filesystem, archive_moves + publish_moves)
        self.discard()

    def discard(self) -> None:
        """Delete this write's staging directory, including any remaining staged files."""
        filesystem, staging_dir = resolve_filesystem(self._staging)
        if filesystem.get_file_info(staging_dir).type == fs.FileType.Directory:
            filesystem.delete_dir(staging_dir)

    def _kept(
        self, filesystem: fs.FileSystem, root: str, written_names: Collection[str]
    ) -> dict[str, int]:
        """Return the entries of the previous manifest that a partial write retains."""
        if not filesystem.get_file_info(f"{root}/{MANIFEST_FILE}").is_file:
            raise FileNotFoundError(
                f"There is no complete write to amend in {self._folder}"
            )
        with filesystem.open_input_stream(f"{root}/{MANIFEST_FILE}") as stream:
            previous_manifest = json.loads(stream.read())
        written_folders = set(map(posixpath.dirname, written_names))
        return {
            name: n_rows
            for name, n_rows in previous_manifest.items()
            if not (
                posixpath.dirname(name) in written_folders
                and self._replaced.fullmatch(name)
            )
        }

    def _superseded(
        self, filesystem: fs.FileSystem, root: str, written_names: Collection[str]
    ) -> Iterator[str]:
        """Yield relative paths to archive. A fully superseded subfolder moves as one where supported."""
        names_by_folder = defaultdict(list)
        scan_dirs = (
            {posixpath.dirname(f"{root}/{n}") for n in written_names}
            if self._partial
            else {root}
        )
        for scan_dir in sorted(scan_dirs):
            selector = fs.FileSelector(
                scan_dir, allow_not_found=True, recursive=not self._partial
            )
            for entry in filesystem.get_file_info(selector):
                name = posixpath.relpath(entry.path, root)
                names_by_folder[posixpath.dirname(name)].append(name)
        if self._partial or MANIFEST_FILE in names_by_folder[""]:
            yield MANIFEST_FILE
        for folder, names in names_by_folder.items():
            stale_names = [
                name
                for name in names
                if name in written_names or self._replaced.fullmatch(name)
            ]
            can_move_folder = (
                folder
                and stale_names == names
                and filesystem.type_name in _DIR_RENAME_FILESYSTEMS
            )
            yield from [folder] if can_move_folder else stale_names


def _move_files_with_rollback(
    filesystem: fs.FileSystem, moves: Sequence[tuple[str, str]]
) -> None:
    completed_moves = []
    try:
        for source, target in moves:
            filesystem.create_dir(posixpath.dirname(target))
            filesystem.move(source, target)
            completed_moves.append((source, target))
    except OSError:
        for source, target in reversed(completed_moves):
            filesystem.move(target, source)
        raise
