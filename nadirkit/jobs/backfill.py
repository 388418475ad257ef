"""Jobs that backfill the position table with positions missed by the feed."""

from pyspark.sql import DataFrame

from nadirkit.operators import logs
from nadirkit.operators.catalog import get_near_earth_elements
from nadirkit.operators.forecasts import impute_gap_positions
from nadirkit.operators.joins import null_safe_anti_join
from nadirkit.operators.propagation import filter_successful_states
from nadirkit.session import cached, materialize
from nadirkit.warehouse import Warehouse


def fill_gaps(warehouse: Warehouse, catalog: DataFrame | None = None) -> DataFrame:
    """Append and return imputed positions for the ticks missed during short outages.

    Idempotent: filled gaps are no longer detected, so a rerun adds no rows.
    """
    catalog = warehouse.catalog.read() if catalog is None else catalog
    imputed = impute_gap_positions(
        warehouse.positions.read(), get_near_earth_elements(catalog)
    )
    return warehouse.positions.append(filter_successful_states(imputed))


def merge_logs(warehouse: Warehouse, position_logs: DataFrame) -> DataFrame:
    """Insert and return logged positions whose ``(norad_id, timestamp)`` key is not in the table.

    Unreadable logs and entries missing an ID or timestamp are reported in ``log_problems``.
    """
    with cached(
        logs.explode_log_entries(logs.parse_logs(position_logs), keep_unreadable=True)
    ) as entries:
        warehouse.table("log_problems").replace(logs.find_invalid_entries(entries))
        deduplicated = materialize(logs.deduplicate_entries(entries), "logged")
    existing = warehouse.positions.read_around(deduplicated)
    new_positions = materialize(
        null_safe_anti_join(deduplicated, existing, ["norad_id", "timestamp"]), "new"
    )
    warehouse.positions.append(new_positions)
    return new_positions
