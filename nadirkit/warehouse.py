"""The warehouse directory that holds a deployment's tables and streaming checkpoints."""

import hashlib
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from nadirkit.operators.catalog import CATALOG_ROLLUP
from nadirkit.operators.dashboard import POSITION_ROLLUP
from nadirkit.schemas import (
    CATALOG_FIELDS,
    INPUT_SCHEMAS,
    MESSAGE_FIELDS,
    POSITION_FIELDS,
    Fields,
)
from nadirkit.sources.files import Folder
from nadirkit.sources.tables import Table


class Warehouse:
    """Provides access to the tables under ``root``. Opening a table does not create it.

    In the Spark catalog they belong to ``database``, whose default name is derived from the path.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._location = unquote(Folder(spark, root).uri())
        digest = hashlib.sha256(self._location.encode()).hexdigest()
        self.database = database or f"tracking_{digest[:12]}"
        self._opened: dict[tuple[str, bool], Table] = {}

    def table(self, name: str, fields: Fields | None = None, **layout_options) -> Table:
        """Return the table ``name``. See ``Table`` for the layout options."""
        cache_key = (name, bool(fields or layout_options))
        if cache_key not in self._opened:
            path = f"{self._location}/{name}"
            qualified_name = f"{self.database}.{re.sub(r'\W', '_', name)}"
            self._opened[cache_key] = Table(
                self.spark, path, qualified_name, fields, **layout_options
            )
        return self._opened[cache_key]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for ``stream_name``."""
        return f"{self.root}/checkpoints/{stream_name}"

    def open_for_sql(self) -> None:
        """Register the position and satellite catalog tables and their two views, if missing.

        Any session that shares the Spark catalog can then query them by name, though it may need
        a ``REFRESH TABLE`` to see later changes.
        """
        views = {
            "analytics_positions": POSITION_ROLLUP.format(
                positions=self.positions.register().name
            ),
            "analytics_satellites": CATALOG_ROLLUP.format(
                catalog=self.catalog.register().name
            ),
        }
        for name, statement in views.items():
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.database}.{name} AS {statement}"
            )

    def view(self, name: str) -> DataFrame:
        """Read a table or view registered by ``open_for_sql`` through the Spark catalog."""
        return self.spark.table(f"{self.database}.{name}")

    @property
    def positions(self) -> Table:
        """All stored positions, partitioned by day."""
        return self.table("satellite_positions", POSITION_FIELDS, daily_by="timestamp")

    @property
    def catalog(self) -> Table:
        """One snapshot of the satellite catalog per load date."""
        return self.table("raw_satellites", CATALOG_FIELDS, daily_by="fetched_at")

    @property
    def rejected_messages(self) -> Table:
        """The dead-letter table, with each message's raw bytes and rejection reason."""
        fields = MESSAGE_FIELDS | {"reason": "STRING"}
        return self.table("rejected_messages", fields, daily_by="received_at")

    @property
    def position_logs(self) -> Table:
        """The ingested position logs."""
        return self.table("position_logs", INPUT_SCHEMAS["position_logs"])
