"""DuckDB reference SQL for the ``orbits`` queries that do not require orbit propagation."""

from nadirkit.plans.common_sql import instant, newest
from nadirkit.schemas import ELEMENTS


def _check_digit_ok_sql(line: str) -> str:
    char_value = "lambda c: if(c = '-', 1, strpos('123456789', c))"
    total = f"list_sum(list_transform(string_split({line}[:68], ''), {char_value}))"
    return f"if(length({line}) >= 69, {line}[69] = ({total} % 10)::VARCHAR, NULL)"


_DECIMALS = "line2[9:16], line2[18:25], line2[35:42], line2[44:51], line2[53:63]"

ALL_SETS = "SELECT * FROM tle_sets"

SET_STATUS = rf"""
    SELECT set_id,
           CASE WHEN line1 IS NULL OR line2 IS NULL THEN 'missing_line'
                WHEN length(line1) < 69 OR length(line2) < 69 THEN 'short_line'
                WHEN line1[1] <> '1' OR line2[1] <> '2' THEN 'wrong_line'
                WHEN NOT regexp_full_match(
                    concat_ws('|', line1[3:7], line2[3:7], line1[19:32], line1[54:61], line2[27:33],
                              {_DECIMALS}),
                    ' *\d+\| *\d+\|\d\d *\d+\.\d{{8}}\|[ +-]\d{{5}}[+-]\d\|\d{{7}}'
                    || '(\| *(\d+\.?\d*|\.\d+)){{5}}') THEN 'bad_field'
                WHEN line1[3:7]::INT <> line2[3:7]::INT THEN 'number_mismatch'
                ELSE 'ok' END AS status,
           {_check_digit_ok_sql("line1")} AS line1_check_ok, {_check_digit_ok_sql("line2")} AS line2_check_ok
    FROM tle_sets"""

DECODED_SETS = f"""
    WITH decodable AS MATERIALIZED (
        SELECT * FROM tle_sets JOIN ({SET_STATUS}) USING (set_id) WHERE status = 'ok')
    SELECT set_id, name, line1[3:7]::BIGINT AS norad_id,
           make_date(1957 + (line1[19:20]::INT + 43) % 100, 1, 1)::TIMESTAMPTZ
               + to_microseconds((replace(line1[21:32], '.', '')::BIGINT - 100000000) * 864)
               AS epoch,
           line2[53:63]::DOUBLE AS mean_motion, ('0.' || line2[27:33])::DOUBLE AS eccentricity,
           line2[9:16]::DOUBLE AS inclination, line2[18:25]::DOUBLE AS ra_of_asc_node,
           line2[35:42]::DOUBLE AS arg_of_pericenter, line2[44:51]::DOUBLE AS mean_anomaly,
           (trim(line1[54]) || '0.' || line1[55:59] || 'e' || line1[60:61])::DOUBLE AS bstar,
           line1_check_ok AND line2_check_ok AS checksum_ok
    FROM decodable"""

SETS_AT_TICKS = f"""
    SELECT set_id, name, norad_id, unnest((SELECT list(tick_at) FROM feed_ticks)) AS timestamp
    FROM ({DECODED_SETS})"""

MERGED_CATALOG = f"""
    SELECT norad_cat_id, object_name,
           {", ".join(f"coalesce(s.{c}, r.{c}) AS {c}" for c in ("epoch", *ELEMENTS))},
           object_type, set_id
    FROM (SELECT * REPLACE ({instant("epoch")} AS epoch) FROM {newest("raw_satellites")}) r
    LEFT JOIN ({DECODED_SETS}) s
        ON name = object_name AND norad_id = norad_cat_id % 100000
           AND (r.epoch IS NULL OR s.epoch > r.epoch)
    QUALIFY row_number() OVER (PARTITION BY norad_cat_id ORDER BY s.epoch DESC, set_id DESC) = 1"""
