"""Incremental export of a table to plain Parquet, for tools that cannot read its journal."""

from __future__ import annotations

import uuid

from tickmood.sources import files
from tickmood.sources.day_table import DayTable
from tickmood.sources.journal import Journal

_VERSIONS_FILE = "versions.json"


def export_table(
    table: DayTable, export_path: str, history: str | None = None
) -> set[str]:
    """Make ``export`` hold exactly the table's current rows, in folders such as ``day=2024-05-07``.

    Only the days that changed since the last export are copied, without a shuffle, and their names are returned.
    Each is swapped in whole, so a reader never sees a row twice, though it may miss a day for a moment. An export
    that was interrupted is completed by the next.

    Nothing is deleted: a day's earlier version is kept in ``history``, a folder on the same file system that by
    default lies beside the export. A location that holds anyone else's files raises ``FileExistsError``.
    """
    spark, export_path = table.spark, export_path.rstrip("/")
    history = history or f"{export_path}-history"
    if table.is_plain():
        raise ValueError(f"{table.journal.path} is plain Parquet already")
    if not files.exists(spark, table.journal.path):
        raise FileNotFoundError(f"there is no table at {table.journal.path}")
    if files.has_data(spark, export_path) and not files.exists(spark, f"{history}/of"):
        raise FileExistsError(
            f"{export_path} holds files that are not from an export recorded in {history}"
        )
    endpoint_uris = [
        files.to_uri(spark, path) for path in (table.journal.path, export_path)
    ]
    if files.get_or_create_json(spark, f"{history}/of", endpoint_uris) != endpoint_uris:
        raise FileExistsError(
            f"{history} records the export of another table, or to another place"
        )

    export_log = Journal(spark, f"{history}/exports")
    versions = table.day_versions()
    exported_versions = (
        files.read_json(
            spark, f"{export_log.folder(last_commit.number)}/{_VERSIONS_FILE}"
        )
        if (last_commit := export_log.last())
        else {}
    )
    existing_days = {
        path.rpartition("=")[2]
        for path in files.matching(spark, f"{export_path}/day=*")
    }
    stale_days = {
        day
        for day, version in versions.items()
        if day not in existing_days or exported_versions.get(day) != version
    }
    changed_days = stale_days | (existing_days - set(versions))
    attempt_dir = f"{history}/attempts/{uuid.uuid4().hex}"
    if stale_days:
        table.read_days(stale_days).withColumn("day", table.day).write.partitionBy(
            "day"
        ).parquet(f"{attempt_dir}/new")
    files.make_folder(spark, export_path)
    for day in sorted(changed_days):
        if day in existing_days:
            files.move_folder(
                spark, f"{export_path}/day={day}", f"{attempt_dir}/earlier/day={day}"
            )
        if day in stale_days:
            files.move_folder(
                spark, f"{attempt_dir}/new/day={day}", f"{export_path}/day={day}"
            )
    if changed_days:
        export_log.commit(
            None,
            lambda commit_dir: files.write_json(
                spark, f"{commit_dir}/{_VERSIONS_FILE}", versions
            ),
        )
    return changed_days
