"""Crash-safe folder replacement: a folder is published only after it has been fully written.

New data is staged under `_swap/` next to its destination, hidden from readers, and then renamed. The previous
folder is archived under `_replaced/` so a bad refresh can be rolled back; set a retention policy on these archives.
Requires a single writer per folder and a file system with atomic folder renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from posixpath import join, split

from pyspark.sql import SparkSession

from cartlake.sources import storage

Writer = Callable[[str], object]


def _sibling_path(folder: str, sibling_name: str, *parts: str) -> str:
    """Build a path next to the folder or, for a partition, its table, so even readers of hidden folders miss it."""
    parent, name = re.fullmatch(
        r"(.*?)([^/]+(?:/[^/]*=[^/]*)*)", folder.rstrip("/")
    ).groups()
    return join(parent, sibling_name, name.replace("/", "%2F"), *parts)


def _pending_swap_path(folder: str) -> str:
    return _sibling_path(folder, "_swap")


def staging_path(folder: str) -> str:
    """Return a folder's staging location, which is on the same file system and hidden from readers."""
    return split(_pending_swap_path(folder))[0]


def _write_and_rename(
    spark: SparkSession, folder: str, write_fn: Writer, target: str
) -> None:
    with storage.scratch_folder(spark, staging_path(folder)) as staging_dir:
        write_fn(staging_dir)
        storage.move(spark, staging_dir, target)


def write_once(spark: SparkSession, folder: str, write_fn: Writer) -> None:
    """Stage data with `write_fn` and rename it to `folder`, unless a previous attempt already created `folder`."""
    if not storage.exists(spark, folder):
        _write_and_rename(spark, folder, write_fn, folder)


def replace_folder(spark: SparkSession, folder: str, write_fn: Writer) -> None:
    """Stage data with `write_fn` and replace `folder` with it. A failed write leaves the existing data unchanged."""
    finish_swap(spark, folder)
    _write_and_rename(spark, folder, write_fn, _pending_swap_path(folder))
    finish_swap(spark, folder)


def finish_swap(spark: SparkSession, folder: str) -> None:
    """Complete the pending swap, if any. Safe to interrupt and retry at any point."""
    swap_in(spark, _pending_swap_path(folder), folder)


def swap_in(spark: SparkSession, replacement: str, folder: str) -> None:
    """Archive `folder` and rename `replacement` to it. No-op if `replacement` no longer exists."""
    if storage.exists(spark, replacement):
        if storage.exists(spark, folder):
            archive_folder(spark, folder)
        storage.move(spark, replacement, folder)


def archive_folder(spark: SparkSession, folder: str) -> None:
    """Move a superseded folder under `_replaced/`, organized by name and timestamp."""
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    storage.move(spark, folder, _sibling_path(folder, "_replaced", version))


def readable_path(spark: SparkSession, folder: str) -> str:
    """Return `folder`, or its fully written replacement if a swap was interrupted between its two renames."""
    is_mid_swap = not storage.exists(spark, folder) and storage.exists(
        spark, _pending_swap_path(folder)
    )
    return _pending_swap_path(folder) if is_mid_swap else folder
