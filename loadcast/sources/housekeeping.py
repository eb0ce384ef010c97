"""Table compaction and reporting of reclaimable storage. The library itself never deletes table data."""

from loadcast.sources.release import Release
from loadcast.sources.tables import Table
from loadcast.sources.warehouse import BASELINE_MARK, Version, Warehouse


def compact_table(warehouse: Warehouse, table: Table) -> Warehouse:
    """Rewrite a table with its change sets applied to avoid merging on read. Stop its stream while this runs."""
    release = Release(warehouse, warehouse.folder, "fold")
    release.replace(table, warehouse.read(table))
    return release.publish()


def find_unused_folders(warehouse: Warehouse, keep_versions: int = 1) -> list[str]:
    """List job output folders in this warehouse that are not referenced by the latest versions or any stream.

    These hold replaced tables, expired snapshots and orphaned output from failed attempts. Call this only
    while no job is running. Note that another output folder may still reference tables inherited from this one.
    """
    latest = warehouse.version
    baselines = {
        number for mark, number in latest.marks.items() if mark.endswith(BASELINE_MARK)
    }
    recent = range(max(1, latest.number - keep_versions + 1), latest.number)
    versions = [
        latest,
        *(Version.load(warehouse.root, number) for number in baselines.union(recent)),
    ]
    referenced = {
        folder
        for version in versions
        for location in version.tables.values()
        for folder in location.all_folders
    }
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced}

    candidates = []
    for table in sorted(latest.tables):
        for name in (warehouse.root / table).names():
            attempt_path = warehouse.root / table / name
            if str(attempt_path) in referenced_parents:
                candidates += [
                    f"{attempt_path}/{partition}"
                    for partition in attempt_path.names()
                    if "=" in partition
                ]
            else:
                candidates.append(str(attempt_path))
    return [folder for folder in candidates if folder not in referenced]
