"""Find store folders that a retention job can delete. The library never deletes them itself."""

from collections.abc import Iterator

from regulars.storage.store import Store


def find_superseded_folders(store: Store, keep_commits: int = 10) -> Iterator[str]:
    """Yield folders not referenced by a job's recent commits, excluding in-progress writes.

    Only the retained commits are read, so the cost doesn't grow with the age of the store.
    """
    for pointer in store.pointers():
        latest_version = pointer.latest()[0]
        referenced: dict[str, set[str]] = {}
        for version in range(latest_version, 0, -1)[: max(keep_commits, 1)]:
            for name, partitions in pointer.state_at(version).items():
                if name.startswith("table/"):
                    referenced.setdefault(name.removeprefix("table/"), set()).update(
                        *partitions.values()
                    )
        for table, folders in sorted(referenced.items()):
            written = _list_written_folders(store, table, latest_version)
            yield from (
                f"{store.root}/{folder}" for folder in written if folder not in folders
            )


def _list_written_folders(store: Store, table: str, max_version: int) -> Iterator[str]:
    """Yield each write's folder or its month partitions. Write names contain the commit version."""
    for write_name in (store.root / table).names():
        if int(write_name.removeprefix("write=").split("-")[0]) <= max_version:
            folder = f"{table}/{write_name}"
            partitions = [
                f"{folder}/{name}"
                for name in (store.root / folder).names()
                if "=" in name
            ]
            yield from partitions or [folder]
