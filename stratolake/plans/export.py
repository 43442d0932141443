"""Export the tables that dashboards read as plain Parquet, at a fixed path per run date."""

import logging
import uuid
from datetime import date

from stratolake.plans.lake import REPORTS, Lake
from stratolake.sources.locations import Location

log = logging.getLogger(__name__)

EXPORTED_TABLES = ("bi", *REPORTS)


def export_path(export_root: str, run_date: date, table_name: str) -> str:
    """Return the directory whose Parquet files hold exactly the table's export for ``run_date``."""
    return f"{export_root}/{run_date}/{table_name}"


def export_dashboard(lake: Lake, export_root: str, run_date: date) -> None:
    """Export the current version of the dashboard table and both reports.

    Each table is written under ``_drafts`` and then renamed into place. An existing export for the
    same date is moved to ``_replaced``, because the library never deletes published data.
    """
    root = Location(lake.spark, export_root)
    (root / str(run_date)).make_folder()
    for table_name in EXPORTED_TABLES:
        dir_name = f"{run_date}-{table_name}-{uuid.uuid4().hex}"
        temp_dir = root / "_drafts" / dir_name
        lake.table(table_name).read().write.parquet(str(temp_dir))
        target_dir = Location(lake.spark, export_path(root.path, run_date, table_name))
        if target_dir.exists():
            target_dir.rename_to((root / "_replaced").make_folder() / dir_name)
        temp_dir.rename_to(target_dir)
        log.info("%s exported %s to %s", run_date, table_name, target_dir)
