"""Classify crawled URLs against the blocklists and allowlists in effect at fetch time.

Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nadirkit.operators.joins import KeySalter
from nadirkit.session import configure, materialize

VERDICT_COLUMNS = (
    "blocked matched_target matched_list valid_from valid_to n_active".split()
)

# Optional scheme and user info, host (group 1), optional port, and path (group 2).
_URL_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//+)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)[^/?#]*([^?#]*)"
_IP_HOST_PATTERN = r"^(\[.*\]|[0-9.]+)$"


def split_url(url: Column | str) -> Column:
    """Parse a URL into a struct of lowercase host ``labels`` and path ``segments``.

    Scheme, user, port, query, fragment and empty parts are dropped. An IP address is one label.
    """
    normalized = F.translate(F.lower(F.btrim(url, F.lit(" \t\r\n"))), "\\", "/")
    host, path = (F.regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2))
    labels = F.when(host.rlike(_IP_HOST_PATTERN), F.array(host)).otherwise(
        F.split(host, r"\.")
    )
    return F.struct(
        F.array_remove(labels, "").alias("labels"),
        F.array_remove(F.split(path, "/"), "").alias("segments"),
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated list entries into the intervals in which each target was blocked or allowed.

    An entry has a ``target`` (a domain with an optional path), a ``list_name``, an ``action``
    (``block``, ``allow`` or ``remove``) and the UTC date ``listed_on``. It is valid from that date
    (``valid_from``, inclusive) until the same list changes the target's action (``valid_to``,
    exclusive; null if open-ended). For same-day entries, precedence is block > allow > remove.

    Entries without a domain, date or known action are ignored, duplicates have no effect, and a
    null ``list_name`` is treated as a separate list. Entries are first deduplicated to one per
    day, so window size is bounded by the number of days even for hot keys.
    """
    precedence = "array_position(array('remove', 'allow', 'block'), lower(action))"
    daily_entries = (
        entries.select(
            split_url("target").alias("at"), "list_name", "action", "listed_on"
        )
        .selectExpr(
            "concat_ws('/', array_join(at.labels, '.'), at.segments) AS target",
            "size(at.labels) AS n_labels",
            "size(at.segments) AS n_segments",
            "list_name",
            "try_cast(listed_on AS DATE) AS valid_from",
            f"{precedence} AS strength",
        )
        .filter("n_labels > 0 AND strength > 0 AND valid_from IS NOT NULL")
        .groupBy("target", "n_labels", "n_segments", "list_name", "valid_from")
        .agg(F.max("strength").alias("strength"))
    )
    history_window = Window.partitionBy("target", "list_name").orderBy("valid_from")
    return (
        daily_entries.withColumn("before", F.lag("strength").over(history_window))
        .filter("NOT strength <=> before")
        .withColumn("valid_to", F.lead("valid_from").over(history_window))
        .filter("strength > 1")
        .selectExpr("* EXCEPT (before, strength)", "strength = 3 AS blocks")
    )


def _match_entries_as_of(
    visits: DataFrame, intervals: DataFrame, depths: list[tuple[int, int]]
) -> DataFrame:
    """As-of join each ``visit`` to its most specific active entry and count its active matches."""
    targets_sql = ", ".join(
        f"if(size(visit.labels) >= {n_labels} AND size(visit.segments) >= {n_segments},"
        f" concat_ws('/', array_join(slice(visit.labels, -{n_labels}, {n_labels}), '.'),"
        f" slice(visit.segments, 1, {n_segments})), NULL)"
        for n_labels, n_segments in depths
    )
    candidates = visits.selectExpr(
        "visit", f"explode(array_compact(array({targets_sql}))) AS target"
    )
    return (
        KeySalter(candidates, "target")
        .join(candidates, intervals)
        .filter(
            "valid_from <= visit.day AND (valid_to IS NULL OR visit.day < valid_to)"
        )
        .groupBy("visit")
        .agg(
            F.expr("""max(struct(n_labels, n_segments, blocks, list_name, target,
                              valid_from, valid_to)) AS entry"""),
            F.count("*").alias("n_active"),
        )
    )


def with_list_verdict(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
) -> DataFrame:
    """Add ``VERDICT_COLUMNS`` to each capture, based on ``build_validity_intervals(entries)``.

    A target also matches its subdomains and subpaths. Among the entries active at fetch time, the
    longest domain takes precedence, then the longest path, then block over allow.

    A capture without a host or timestamp matches nothing and is not blocked. All rows are kept,
    including duplicates, as are all columns not named in ``VERDICT_COLUMNS``. Captures with the
    same lookup key are evaluated once, and both joins are salted. ``captures`` is scanned more
    than once, so it should be materialized.
    """
    configure(captures.sparkSession)
    intervals = materialize(build_validity_intervals(entries), "list-intervals")
    # Safe to collect: one row per (host depth, path depth) pair, bounded by URL length.
    depths = sorted(
        intervals.select("n_labels", "n_segments").distinct().collect()
    ) or [(1, 0)]
    max_labels, max_segments = map(max, zip(*depths))

    passthrough_cols = [
        name for name in captures.columns if name.lower() not in VERDICT_COLUMNS
    ]
    row_struct = F.struct(
        *(F.col(f"`{name.replace('`', '``')}`") for name in passthrough_cols)
    )
    keyed_captures = captures.select(
        row_struct, split_url(url_col), F.col(fetched_at_col).try_cast("date")
    )
    keyed_captures = keyed_captures.toDF("row", "at", "day").selectExpr(
        "row",
        f"""struct(reverse(slice(reverse(at.labels), 1, {max_labels})) AS labels,
                   slice(at.segments, 1, {max_segments}) AS segments, day) AS visit""",
    )
    visits = materialize(keyed_captures.groupBy("visit").count(), "visits")
    verdicts = _match_entries_as_of(visits, intervals, depths)
    return (
        KeySalter(visits, "visit", "count")
        .join(keyed_captures, verdicts, how="left")
        .selectExpr(
            "row.*",
            "coalesce(entry.blocks, false) AS blocked",
            "entry.target AS matched_target",
            "entry.list_name AS matched_list",
            "entry.valid_from",
            "entry.valid_to",
            "coalesce(n_active, 0) AS n_active",
        )
    )
