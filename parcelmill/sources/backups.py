"""Rewrite stored tables with backup and rollback support.

Each step replaces one table atomically, and a table is always backed up before it is
overwritten. An interrupted job loses no data and is safe to rerun.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from parcelmill.sources.store import TableStore

log = logging.getLogger(__name__)

BACKUP_SUFFIX = "_old"
_REWRITTEN_MARKER = "rewritten"


def rewrite_with_backup(
    store: TableStore, name: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Back up a table as ``NAME_old`` and overwrite it with the transformed rows.

    An already rewritten table keeps its backup and is rewritten from it, so the transform is
    never applied twice. A table that has been rebuilt since the last rewrite gets a new backup.
    """
    backup_name = name + BACKUP_SUFFIX
    if _REWRITTEN_MARKER not in store.note(name):
        store.copy(name, backup_name)
    metadata = {**store.note(backup_name), _REWRITTEN_MARKER: True}
    rewritten_df = store.replace(name, transform(store.read(backup_name)), metadata)
    old_shape = store.version(backup_name).shape
    new_shape = store.version(name).shape
    log.info("Rewrote %s from shape %s to shape %s", name, old_shape, new_shape)
    return rewritten_df


def restore_backups(store: TableStore, names: Sequence[str], keep_suffix: str) -> None:
    """Restore tables from their backups, keeping each rewritten table as ``NAME<keep_suffix>``."""
    if missing := [name for name in names if not store.exists(name + BACKUP_SUFFIX)]:
        raise FileNotFoundError(
            f"Nothing was restored: there is no backup of {missing}"
        )
    for name in names:
        if _REWRITTEN_MARKER in store.note(name):
            store.copy(name, name + keep_suffix)
            store.copy(name + BACKUP_SUFFIX, name)
