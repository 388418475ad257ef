"""Map each predefined query that has a SQL equivalent to its reference SQL."""

from nadirkit.plans import (
    catalog,
    catalog_sql,
    dashboard,
    dashboard_sql,
    documents,
    documents_sql,
    live,
    live_sql,
    messages,
    messages_sql,
    orbits,
    orbits_sql,
    tracks,
    tracks_sql,
    upkeep,
    upkeep_sql,
)

REFERENCE_SQL_BY_QUERY = {
    dashboard.position_kpis: dashboard_sql.HEADLINE,
    dashboard.kpi_objects: dashboard_sql.OBJECT_COUNT,
    dashboard.kpi_positions: dashboard_sql.POSITION_COUNT,
    dashboard.kpi_mean_altitude: dashboard_sql.MEAN_ALTITUDE,
    dashboard.kpi_last_update: dashboard_sql.LAST_UPDATE,
    dashboard.update_label: dashboard_sql.UPDATE_LABELS,
    dashboard.round_to: dashboard_sql.ROUNDED_POSITIONS,
    dashboard.latest_positions: dashboard_sql.LATEST_POSITIONS,
    dashboard.display_tracks: dashboard_sql.DISPLAY_TRACKS,
    dashboard.latitude_projection: dashboard_sql.LATITUDES,
    dashboard.latitude_series: dashboard_sql.LATITUDE_SERIES,
    dashboard.latitude_histogram: dashboard_sql.LATITUDE_HISTOGRAM,
    dashboard.object_stats: dashboard_sql.OBJECT_STATS,
    dashboard.altitude_ranking: dashboard_sql.OBJECT_STATS,
    dashboard.object_stats_ranking: dashboard_sql.RANKED_OBJECT_STATS,
    dashboard.position_rollup: dashboard_sql.POSITION_ROLLUP,
    dashboard.position_rollup_view: dashboard_sql.POSITION_ROLLUP,
    dashboard.dashboard_refresh: dashboard_sql.PANEL_SIZES,
    dashboard.latitude_series_downsample: dashboard_sql.DOWNSAMPLED_LATITUDES,
    dashboard.ground_density_grid: dashboard_sql.DENSITY_GRID,
    dashboard.globe_replay_frames: dashboard_sql.REPLAY_FRAMES,
    dashboard.lowest_objects_per_day: dashboard_sql.LOWEST_OBJECTS,
    catalog.catalog_load: catalog_sql.TYPED_RECORDS,
    catalog.load_stamp: catalog_sql.STAMPED_RECORDS,
    catalog.catalog_daily_load: catalog_sql.CATALOG_AFTER_LOADS,
    catalog.catalog_load_report: catalog_sql.LOAD_REPORT,
    catalog.catalog_current_upsert: catalog_sql.CURRENT_CATALOG,
    catalog.catalog_snapshot_of_day: catalog_sql.SNAPSHOT_OF_DAY,
    catalog.load_date: catalog_sql.LOAD_DATES,
    catalog.iso_parse: catalog_sql.PARSED_EPOCHS,
    catalog.catalog_rollup: catalog_sql.CATALOG_ROLLUP,
    catalog.catalog_rollup_view: catalog_sql.CATALOG_ROLLUP,
    catalog.type_counts: catalog_sql.TYPE_COUNTS,
    catalog.type_shares: catalog_sql.TYPE_SHARES,
    catalog.catalog_daily_changes: catalog_sql.DAILY_CHANGES,
    catalog.catalog_identity_history: catalog_sql.IDENTITY_HISTORY,
    catalog.catalog_quality_report: catalog_sql.CATALOG_QUALITY,
    catalog.orbit_geometry: catalog_sql.ORBIT_GEOMETRY,
    catalog.altitude_shell_census: catalog_sql.SHELL_COUNTS,
    catalog.orbit_raise_detection: catalog_sql.ORBIT_RAISES,
    catalog.decay_trend_fit: catalog_sql.DECAY_TRENDS,
    catalog.tracking_coverage: catalog_sql.TRACKING_COVERAGE,
    catalog.positions_with_catalog_asof: catalog_sql.POSITIONS_WITH_CATALOG,
    documents.staging_write: documents_sql.STAGED_CATALOG,
    documents.staging_scan: documents_sql.STAGED_OBJECTS,
    documents.staging_load_gate: documents_sql.STAGING_STATUS,
    documents.staging_summary: documents_sql.STAGING_SUMMARIES,
    documents.retention_cutoff: documents_sql.RUN_CUTOFFS,
    documents.position_log_scan: documents_sql.LOGGED_POSITIONS,
    documents.position_log_cleanup: documents_sql.LOG_CLEANUP,
    documents.scheduled_refresh_run: documents_sql.REFRESH_RUN,
    upkeep.table_scan: upkeep_sql.ALL_POSITIONS,
    upkeep.ensure_tables: upkeep_sql.TABLE_SIZES,
    upkeep.position_quality_report: upkeep_sql.POSITION_QUALITY,
    upkeep.retention_filter: upkeep_sql.RETAINED_POSITIONS,
    upkeep.retention_audit: upkeep_sql.RETENTION_AUDIT,
    upkeep.position_table_retention: upkeep_sql.RETAINED_POSITIONS,
    upkeep.position_dedup_compaction: upkeep_sql.DISTINCT_POSITIONS,
    upkeep.log_backfill_merge: upkeep_sql.POSITIONS_ONLY_IN_LOGS,
    upkeep.rollup_incremental_merge: upkeep_sql.HOURLY_ALTITUDES,
    orbits.tle_source: orbits_sql.ALL_SETS,
    orbits.tle_decode: orbits_sql.DECODED_SETS,
    orbits.tle_validation: orbits_sql.SET_STATUS,
    orbits.tle_catalog_merge: orbits_sql.MERGED_CATALOG,
    orbits.object_ticks: orbits_sql.SETS_AT_TICKS,
    tracks.tracking_gaps: tracks_sql.TRACKING_GAPS,
    tracks.position_jump_outliers: tracks_sql.JUMPS,
    tracks.equator_crossings: tracks_sql.EQUATOR_CROSSINGS,
    tracks.track_resample: tracks_sql.RESAMPLED_TRACKS,
    tracks.track_polylines: tracks_sql.TRACK_SEGMENTS,
    tracks.close_approaches_observed: tracks_sql.CLOSE_APPROACHES,
    tracks.proximity_groups: tracks_sql.PROXIMITY_GROUPS,
    tracks.identity_components: tracks_sql.IDENTITY_COMPONENTS,
    tracks.orbit_plane_groups: tracks_sql.ORBIT_PLANE_GROUPS,
    messages.iso_format: messages_sql.TIMESTAMP_TEXTS,
    messages.message_decode: messages_sql.ACCEPTED_MESSAGES,
    messages.message_rejects: messages_sql.REJECTED_MESSAGES,
    messages.ingest_lag_report: messages_sql.INGEST_LAG,
    messages.position_stream_ingest: messages_sql.INGESTED_POSITIONS,
    messages.position_ingest_restart: messages_sql.ROLLUP_AFTER_INGEST,
    messages.ingest_from_latest_offset: messages_sql.POSITIONS_SINCE_SUBSCRIPTION,
    messages.stream_dedup_ingest: messages_sql.DISTINCT_TIMELY_POSITIONS,
    messages.consumer_group_lag: messages_sql.GROUP_LAG,
    upkeep.shared_store_cycle: upkeep_sql.VIEWS_BY_STAGE,
    documents.json_file_handoff: documents_sql.OUTPUT_DOCUMENTS,
    live.live_dashboard_refresh: live_sql.MESSAGE_HEADLINE,
    live.live_latest_positions: dashboard_sql.LATEST_POSITIONS,
    live.live_object_stats: dashboard_sql.OBJECT_STATS,
    live.live_latitude_histogram: dashboard_sql.LATITUDE_HISTOGRAM,
    live.stream_silent_objects: live_sql.SILENT_OBJECTS,
    live.stream_sliding_activity: live_sql.SLIDING_ACTIVITY,
    live.stream_type_activity: live_sql.TYPE_ACTIVITY,
    live.stream_tracking_sessions: live_sql.TRACKING_SESSIONS,
    live.stream_low_altitude_alerts: live_sql.LOW_ALTITUDE_ALERTS,
    live.stream_station_proximity: live_sql.STATION_WARNINGS,
}
