"""The analysis written as plain SQL, to check the DataFrame version against.

The text is DuckDB SQL over the input tables registered as views named
``sightings``, ``user_pois`` and ``cities``.  Each stage is one common table
expression; ``stage_sql(name)`` selects one stage, and the ``*_SQL``
constants are the stages for the default region and month.  Only exact
results have SQL here (no approximate or storage-bound jobs).

DuckDB differs from Spark in ways the text accounts for: ``CAST(double AS
INTEGER)`` rounds (so ``trunc`` comes first), integer sums are HUGEINT and
ranks BIGINT (so results are cast), and weekdays use ``isodow``.
"""

from __future__ import annotations

from dwellkit.config import (
    DEFAULT_CITY,
    DEFAULT_MONTHS,
    DEFAULT_PROVINCE,
    GRID_DLAT,
    GRID_DLON,
    GRID_LAT0,
    GRID_LON0,
)

_TIME_TEXT = r"^\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d+)?\s*$"


def parsed_time_sql(col: str) -> str:
    """SQL of the wall-clock parse of a text column (NULL when not a real time)."""
    return (f"try_strptime(nullif(regexp_extract({col}, '{_TIME_TEXT}', 1), ''), "
            f"'%Y-%m-%d %H:%M:%S')")


def _cell(x: str, origin: float, step: float) -> str:
    return f"CAST(trunc(({x} - {origin!r}e0) / {step!r}e0 + 0.5e0) AS INTEGER)"


def _valid(x: str, lo: int, hi: int) -> str:
    return f"(isfinite({x}) AND {x} BETWEEN {lo}e0 AND {hi}e0)"


def stages(months=DEFAULT_MONTHS, province=DEFAULT_PROVINCE, city=DEFAULT_CITY,
           p: str = "") -> list[tuple[str, str]]:
    """The stage CTEs, in order, for one region and months; names get prefix ``p``."""
    month_list = ", ".join(f"'{m}'" for m in months)
    lon_ok = _valid("lon", -180, 180)
    lat_ok = _valid("lat", -90, 90)
    s = [
        ("read_source", f"""
SELECT uid, {parsed_time_sql('stime')} AS stime, date, poi_id, city, province
FROM sightings"""),
        ("scope_observations", f"""
SELECT * FROM {p}read_source
WHERE province = '{province}' AND city = '{city}'
  AND substr(date, 1, 6) IN ({month_list}) AND stime IS NOT NULL"""),
        ("locate_observations", f"""
SELECT o.uid, o.stime, u.weighted_centroid_lon, u.weighted_centroid_lat
FROM {p}scope_observations o
JOIN user_pois u ON o.uid = u.uid AND o.poi_id = u.poi_id
 AND u.province = '{province}' AND u.city = '{city}'"""),
        ("slotted", f"""
SELECT uid, stime, weighted_centroid_lon AS lon, weighted_centroid_lat AS lat,
       date_trunc('minute', stime) - to_minutes(CAST(minute(stime) % 10 AS BIGINT)) AS slot
FROM {p}locate_observations"""),
        ("time_slot", f"""
SELECT uid, stime, slot FROM {p}slotted"""),
        ("slot_means", f"""
SELECT uid, slot,
       avg(CASE WHEN {lon_ok} THEN lon END) AS mlon,
       avg(CASE WHEN {lat_ok} THEN lat END) AS mlat
FROM {p}slotted GROUP BY uid, slot"""),
        ("slot_positions", f"""
SELECT uid, slot AS stime, {_cell('mlon', GRID_LON0, GRID_DLON)} AS loncol,
       {_cell('mlat', GRID_LAT0, GRID_DLAT)} AS latcol
FROM {p}slot_means WHERE mlon IS NOT NULL AND mlat IS NOT NULL"""),
        ("cell_changes", f"""
SELECT uid, stime, loncol, latcol,
       CAST(CASE WHEN lag(loncol) OVER w IS NULL THEN NULL
                 WHEN loncol <> lag(loncol) OVER w OR latcol <> lag(latcol) OVER w THEN 1
                 ELSE 0 END AS INTEGER) AS statuschange
FROM {p}slot_positions WINDOW w AS (PARTITION BY uid ORDER BY stime)"""),
        ("run_ids", f"""
SELECT uid, stime, lead(stime) OVER w AS etime, loncol, latcol,
       CAST(sum(statuschange) OVER (PARTITION BY uid ORDER BY stime
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS statusrank
FROM {p}cell_changes WINDOW w AS (PARTITION BY uid ORDER BY stime)"""),
        ("merge_runs", f"""
SELECT uid, min(stime) AS stime, max(etime) AS etime, count(stime) AS flag,
       loncol, latcol, statusrank
FROM {p}run_ids GROUP BY uid, loncol, latcol, statusrank"""),
        ("extract_stays", f"""
SELECT uid, stime, etime, loncol, latcol, duration,
       CAST(row_number() OVER (PARTITION BY uid ORDER BY stime) AS INTEGER) AS rank
FROM (SELECT *, date_diff('second', stime, etime) AS duration FROM {p}merge_runs)
WHERE duration >= 1800"""),
        ("day_night_split", f"""
SELECT uid, stime, etime, loncol, latcol, duration, day_seconds,
       duration - day_seconds AS night_seconds
FROM (SELECT *, CAST(greatest(0, least(e, 72000) - greatest(s, 28800))
                   + greatest(0, least(e, 158400) - greatest(s, 115200)) AS BIGINT) AS day_seconds
      FROM (SELECT *, hour(stime) * 3600 + minute(stime) * 60 + second(stime) AS s,
                      hour(stime) * 3600 + minute(stime) * 60 + second(stime) + duration AS e
            FROM {p}extract_stays))"""),
        ("cell_dwell", f"""
SELECT uid, loncol, latcol, CAST(sum(day_seconds) AS BIGINT) AS duration_day,
       CAST(sum(night_seconds) AS BIGINT) AS duration_night
FROM {p}day_night_split GROUP BY uid, loncol, latcol"""),
        ("dwell_ranks", f"""
SELECT uid, loncol, latcol, duration_day, duration_night,
       CAST(row_number() OVER (PARTITION BY uid ORDER BY duration_day DESC, loncol, latcol) AS INTEGER) AS rank_day,
       CAST(row_number() OVER (PARTITION BY uid ORDER BY duration_night DESC, loncol, latcol) AS INTEGER) AS rank_night
FROM {p}cell_dwell"""),
        ("cells_per_user", f"""
SELECT uid, count(*) AS grids_count
FROM (SELECT DISTINCT uid, loncol, latcol FROM {p}extract_stays) GROUP BY uid"""),
        ("days_per_user", f"""
SELECT uid, count(DISTINCT CAST(stime AS DATE)) AS days_count FROM {p}extract_stays GROUP BY uid"""),
        ("active_dates", f"""
SELECT DISTINCT uid, CAST(stime AS DATE) AS date FROM {p}extract_stays"""),
        ("weekdays_per_user", f"""
SELECT uid, count(date) AS showdays_work FROM {p}active_dates WHERE isodow(date) <= 5 GROUP BY uid"""),
        ("eligible_users", f"""
SELECT d.uid, d.days_count, c.grids_count
FROM {p}days_per_user d JOIN {p}cells_per_user c ON d.uid = c.uid
WHERE d.days_count >= 20 AND c.grids_count >= 2"""),
        ("home_places", f"""
SELECT r.uid, r.loncol, r.latcol, 'H' AS tag_type,
       'H_' || CAST(r.rank_night - 1 AS VARCHAR) AS activity_tag
FROM {p}dwell_ranks r JOIN {p}eligible_users e ON r.uid = e.uid
WHERE r.rank_night <= 5 AND CAST(r.duration_night AS DOUBLE) / e.days_count >= 18000"""),
        ("non_home_cells", f"""
SELECT d.* FROM {p}cell_dwell d
WHERE NOT EXISTS (SELECT 1 FROM {p}home_places h
                  WHERE h.uid = d.uid AND h.loncol = d.loncol AND h.latcol = d.latcol)"""),
        ("work_ranks", f"""
SELECT uid, loncol, latcol, duration_day,
       CAST(row_number() OVER (PARTITION BY uid ORDER BY duration_day DESC, loncol, latcol) AS INTEGER) AS rank_day
FROM {p}non_home_cells"""),
        ("work_places", f"""
SELECT r.uid, r.loncol, r.latcol, 'W' AS tag_type,
       'W_' || CAST(r.rank_day - 1 AS VARCHAR) AS activity_tag
FROM {p}work_ranks r
JOIN {p}weekdays_per_user w ON r.uid = w.uid
JOIN {p}eligible_users e ON r.uid = e.uid
WHERE r.rank_day <= 5 AND CAST(r.duration_day AS DOUBLE) / w.showdays_work >= 7200"""),
        ("unassigned_cells", f"""
SELECT d.* FROM {p}cell_dwell d
WHERE NOT EXISTS (SELECT 1 FROM {p}home_places h
                  WHERE h.uid = d.uid AND h.loncol = d.loncol AND h.latcol = d.latcol)
  AND NOT EXISTS (SELECT 1 FROM {p}work_places w
                  WHERE w.uid = d.uid AND w.loncol = d.loncol AND w.latcol = d.latcol)"""),
        ("other_ranks", f"""
SELECT uid, loncol, latcol,
       CAST(dense_rank() OVER (PARTITION BY uid ORDER BY greatest(duration_day, duration_night) DESC) AS INTEGER) AS rank_daynight
FROM {p}unassigned_cells"""),
        ("other_places", f"""
SELECT r.uid, r.loncol, r.latcol, 'O' AS tag_type,
       'O_' || CAST(r.rank_daynight - 1 AS VARCHAR) AS activity_tag
FROM {p}other_ranks r
WHERE r.rank_daynight <= 10 AND r.uid IN (SELECT uid FROM {p}eligible_users)"""),
        ("all_places", f"""
SELECT uid, loncol, latcol, activity_tag FROM {p}home_places
UNION ALL SELECT uid, loncol, latcol, activity_tag FROM {p}work_places
UNION ALL SELECT uid, loncol, latcol, activity_tag FROM {p}other_places"""),
        ("home_work_pairs", f"""
SELECT h.uid, h.loncol AS hloncol, h.latcol AS hlatcol, h.activity_tag AS htype,
       w.loncol AS wloncol, w.latcol AS wlatcol, w.activity_tag AS wtype
FROM {p}home_places h JOIN {p}work_places w ON h.uid = w.uid"""),
        ("home_work_flows", f"""
SELECT count(uid) AS count, wloncol, wlatcol, wtype, hloncol, hlatcol, htype
FROM {p}home_work_pairs GROUP BY wloncol, wlatcol, wtype, hloncol, hlatcol, htype"""),
        ("home_work_other_triples", f"""
SELECT hw.uid, hw.hloncol, hw.hlatcol, hw.htype, hw.wloncol, hw.wlatcol, hw.wtype,
       o.loncol AS oloncol, o.latcol AS olatcol, o.activity_tag AS otype
FROM {p}home_work_pairs hw JOIN {p}other_places o ON hw.uid = o.uid"""),
        ("home_work_other_flows", f"""
SELECT count(uid) AS count, hloncol, hlatcol, htype, wloncol, wlatcol, wtype,
       oloncol, olatcol, otype
FROM {p}home_work_other_triples
GROUP BY hloncol, hlatcol, htype, wloncol, wlatcol, wtype, oloncol, olatcol, otype"""),
        ("user_index", f"""
SELECT uid, CAST(dense_rank() OVER (ORDER BY uid) AS INTEGER) AS reindex
FROM (SELECT DISTINCT uid FROM {p}all_places)"""),
        ("tagged_stays", f"""
SELECT s.uid, s.stime, s.etime, s.loncol, s.latcol, a.activity_tag, i.reindex, s.duration
FROM {p}extract_stays s
JOIN {p}all_places a ON s.uid = a.uid AND s.loncol = a.loncol AND s.latcol = a.latcol
JOIN {p}user_index i ON s.uid = i.uid"""),
        ("tag_stays", f"""
SELECT uid, stime, etime, loncol, latcol, activity_tag, reindex FROM {p}tagged_stays"""),
        ("stay_hours", f"""
SELECT reindex, lpad(CAST(hour(stime) AS VARCHAR), 2, '0') AS shour,
       lpad(CAST(hour(etime) AS VARCHAR), 2, '0') AS ehour, activity_tag AS type
FROM {p}tag_stays"""),
        ("stay_hour_counts", f"""
SELECT reindex, shour, ehour, type, count(*) AS count
FROM {p}stay_hours GROUP BY reindex, shour, ehour, type"""),
        ("trips", f"""
SELECT uid, reindex, etime AS stime, loncol AS sloncol, latcol AS slatcol, activity_tag AS stype,
       lead(stime) OVER w AS etime, lead(loncol) OVER w AS eloncol,
       lead(latcol) OVER w AS elatcol, lead(activity_tag) OVER w AS etype,
       date_diff('second', etime, lead(stime) OVER w) AS duration
FROM {p}tag_stays WINDOW w AS (PARTITION BY uid ORDER BY stime)"""),
        ("trip_hours", f"""
SELECT reindex, stype, etype, lpad(CAST(hour(stime) AS VARCHAR), 2, '0') AS shour FROM {p}trips"""),
        ("trip_hour_counts", f"""
SELECT reindex, stype, etype, shour, count(*) AS count
FROM {p}trip_hours GROUP BY reindex, stype, etype, shour"""),
    ]
    return [(p + name, sql) for name, sql in s]


def with_stages(body: str, *stage_lists: list[tuple[str, str]]) -> str:
    """``WITH`` all given stages, then ``body``."""
    ctes = [f"{name} AS ({sql}\n)" for stage_list in stage_lists for name, sql in stage_list]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def stage_sql(name: str, months=DEFAULT_MONTHS, province=DEFAULT_PROVINCE,
              city=DEFAULT_CITY) -> str:
    """SQL selecting one stage for a region and months."""
    return with_stages(f"SELECT * FROM {name}", stages(months, province, city))


def period_sql(name: str, months: list[str] | tuple[str, ...]) -> str:
    """One stage computed for each month on its own, with a ``period`` column."""
    lists = [stages((m,), p=f"m{m}_") for m in months]
    body = "\nUNION ALL\n".join(f"SELECT *, '{m}' AS period FROM m{m}_{name}" for m in months)
    return with_stages(body, *lists)


READ_SOURCE_SQL = stage_sql("read_source")
SCOPE_OBSERVATIONS_SQL = stage_sql("scope_observations")
LOCATE_OBSERVATIONS_SQL = stage_sql("locate_observations")
TIME_SLOT_SQL = stage_sql("time_slot")
SLOT_POSITIONS_SQL = stage_sql("slot_positions")
CELL_CHANGES_SQL = stage_sql("cell_changes")
RUN_IDS_SQL = stage_sql("run_ids")
MERGE_RUNS_SQL = stage_sql("merge_runs")
EXTRACT_STAYS_SQL = stage_sql("extract_stays")
DAY_NIGHT_SPLIT_SQL = stage_sql("day_night_split")
CELL_DWELL_SQL = stage_sql("cell_dwell")
DWELL_RANKS_SQL = stage_sql("dwell_ranks")
CELLS_PER_USER_SQL = stage_sql("cells_per_user")
DAYS_PER_USER_SQL = stage_sql("days_per_user")
ACTIVE_DATES_SQL = stage_sql("active_dates")
WEEKDAYS_PER_USER_SQL = stage_sql("weekdays_per_user")
ELIGIBLE_USERS_SQL = stage_sql("eligible_users")
HOME_PLACES_SQL = stage_sql("home_places")
NON_HOME_CELLS_SQL = stage_sql("non_home_cells")
WORK_RANKS_SQL = stage_sql("work_ranks")
WORK_PLACES_SQL = stage_sql("work_places")
UNASSIGNED_CELLS_SQL = stage_sql("unassigned_cells")
OTHER_RANKS_SQL = stage_sql("other_ranks")
OTHER_PLACES_SQL = stage_sql("other_places")
ALL_PLACES_SQL = stage_sql("all_places")
HOME_WORK_PAIRS_SQL = stage_sql("home_work_pairs")
HOME_WORK_FLOWS_SQL = stage_sql("home_work_flows")
HOME_WORK_OTHER_TRIPLES_SQL = stage_sql("home_work_other_triples")
HOME_WORK_OTHER_FLOWS_SQL = stage_sql("home_work_other_flows")
USER_INDEX_SQL = stage_sql("user_index")
TAG_STAYS_SQL = stage_sql("tag_stays")
STAY_HOURS_SQL = stage_sql("stay_hours")
STAY_HOUR_COUNTS_SQL = stage_sql("stay_hour_counts")
TRIPS_SQL = stage_sql("trips")
TRIP_HOURS_SQL = stage_sql("trip_hours")
TRIP_HOUR_COUNTS_SQL = stage_sql("trip_hour_counts")

# grid_cell reads the place table alone: every row, repeats kept.
GRID_CELL_SQL = f"""
SELECT uid, poi_id,
       CASE WHEN {_valid('weighted_centroid_lon', -180, 180)}
            THEN {_cell('weighted_centroid_lon', GRID_LON0, GRID_DLON)} END AS loncol,
       CASE WHEN {_valid('weighted_centroid_lat', -90, 90)}
            THEN {_cell('weighted_centroid_lat', GRID_LAT0, GRID_DLAT)} END AS latcol
FROM user_pois"""
