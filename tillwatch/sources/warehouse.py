"""The day-partitioned tables written by the nightly batch job."""

import posixpath

from tillwatch.schema import ALERT_SCHEMA, EVENT_SCHEMA, LINE_SCHEMA, PROFILE_SCHEMA
from tillwatch.sources.files import Location
from tillwatch.sources.tables import DayPartitionedTable


class Warehouse:
    """The layers between the raw log and the serving table, stored under one root directory."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.quarantine = DayPartitionedTable(folder / "rejected_lines", LINE_SCHEMA)
        self.clean = DayPartitionedTable(folder / "clean_events", EVENT_SCHEMA)
        self.profiles = DayPartitionedTable(folder / "daily_profiles", PROFILE_SCHEMA)
        self.alerts = DayPartitionedTable(folder / "alerts", ALERT_SCHEMA)

    def declare(self, database: str) -> None:
        """Register each layer as a table in ``database``, named after its directory."""
        for table in (self.quarantine, self.clean, self.profiles, self.alerts):
            table.declare(f"{database}.{posixpath.basename(table.folder.uri)}")
