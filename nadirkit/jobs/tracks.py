"""Write propagated ground tracks for the catalog and map polylines for historical tracks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from nadirkit.operators import propagation, sgp4, tracks
from nadirkit.operators.catalog import newest_rows, parse_epoch
from nadirkit.operators.frames import position_records
from nadirkit.schemas import POSITION_FIELDS
from nadirkit.session import materialize
from nadirkit.warehouse import Warehouse


def store_ground_tracks(
    warehouse: Warehouse,
    catalog: DataFrame,
    start: datetime,
    end: datetime,
    step: timedelta = propagation.FEED_INTERVAL,
) -> DataFrame:
    """Overwrite ``ground_tracks`` with every object's positions in ``[start, end)``.

    Objects skipped at one or more timestamps are reported in ``ground_tracks_skipped``.
    """
    objects = propagation.to_feed_objects(parse_epoch(newest_rows(catalog)))
    orbit_terms = materialize(sgp4.with_orbit_terms(objects), "orbit-terms")
    grid = propagation.TimeGrid.between(start, end, step)

    def propagate_states(df: DataFrame) -> DataFrame:
        return sgp4.propagate(propagation.cross_join_grid(df, "norad_id", grid))

    table = warehouse.table("ground_tracks", POSITION_FIELDS, daily_by="timestamp")
    stored_df = table.replace(
        propagation.filter_successful_states(
            position_records(propagate_states(orbit_terms))
        )
    )

    # Propagating the few incomplete objects again costs less than caching every position.
    complete_df = stored_df.groupBy("norad_id").count().filter(f"count = {grid.count}")
    incomplete_df = orbit_terms.join(complete_df, "norad_id", "left_anti")
    report = propagation.report_skipped_objects(propagate_states(incomplete_df))
    warehouse.table("ground_tracks_skipped").replace(report)
    return stored_df


def store_polylines(warehouse: Warehouse, positions: DataFrame) -> DataFrame:
    """Overwrite ``track_polylines`` with segment coordinates and return a summary per segment."""
    pieces = warehouse.table("track_polylines").replace(
        tracks.polyline_pieces(positions)
    )
    return tracks.polyline_segments(pieces)
