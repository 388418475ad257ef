"""Dashboard refresh job that writes one table per panel."""

from pyspark.sql import DataFrame

from nadirkit.operators import dashboard
from nadirkit.operators.catalog import type_shares
from nadirkit.session import run_concurrently
from nadirkit.warehouse import Warehouse


def refresh_dashboard(
    warehouse: Warehouse,
    positions: DataFrame | None = None,
    catalog: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Recompute every panel, overwrite its table ``panels/<name>``, and return the stored panels.

    The inputs default to the warehouse tables and are not modified. A missing table is treated as
    empty. All panels read the same snapshot, even while the consumer is appending.
    """
    positions = warehouse.positions.read() if positions is None else positions
    catalog = warehouse.catalog.read() if catalog is None else catalog
    panels = {}

    def write_panel(name: str, panel: DataFrame) -> DataFrame:
        panels[name] = warehouse.table(f"panels/{name}").replace(panel)
        return panels[name]

    def write_per_name_panels() -> None:
        totals = write_panel("name_totals", dashboard.name_totals(positions))
        stats = dashboard.sort_by_altitude_desc(dashboard.stats_from_totals(totals))
        latest_positions, *_ = run_concurrently(
            warehouse.spark,
            lambda: write_panel(
                "latest_positions", dashboard.positions_at_last_seen(positions, totals)
            ),
            lambda: write_panel("headline", dashboard.headline_figures(totals)),
            lambda: write_panel("object_stats", stats),
        )
        write_panel("display_tracks", dashboard.display_tracks(latest_positions))

    run_concurrently(
        warehouse.spark,
        write_per_name_panels,
        lambda: write_panel("latitude_series", dashboard.latitude_history(positions)),
        lambda: write_panel(
            "latitude_histogram", dashboard.latitude_histogram(positions)
        ),
        lambda: write_panel("type_shares", type_shares(catalog)),
    )
    return panels
