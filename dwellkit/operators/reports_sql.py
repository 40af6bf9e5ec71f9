"""The report queries as DuckDB SQL over the input views, to check them against."""

from __future__ import annotations

from dwellkit.plans.analysis_sql import parsed_time_sql, stages, with_stages

_CHAIN = stages()


def _over_chain(body: str) -> str:
    return with_stages(body, _CHAIN)


HOME_POPULATION_BY_CELL_SQL = _over_chain("""
SELECT loncol, latcol, count(uid) AS residents FROM home_places
WHERE activity_tag = 'H_0' GROUP BY loncol, latcol""")

WORK_POPULATION_BY_CELL_SQL = _over_chain("""
SELECT loncol, latcol, count(uid) AS workers FROM work_places
WHERE activity_tag = 'W_0' GROUP BY loncol, latcol""")

PLACE_COUNTS_PER_USER_SQL = _over_chain("""
SELECT uid,
       count(*) FILTER (WHERE starts_with(activity_tag, 'H_')) AS homes,
       count(*) FILTER (WHERE starts_with(activity_tag, 'W_')) AS works,
       count(*) FILTER (WHERE starts_with(activity_tag, 'O_')) AS others
FROM all_places GROUP BY uid""")

TRIP_MATRIX_BY_HOUR_SQL = _over_chain("""
SELECT substr(stype, 1, 1) AS from_kind, substr(etype, 1, 1) AS to_kind, shour,
       count(*) AS trips
FROM trip_hours GROUP BY from_kind, to_kind, shour""")

STAY_TIME_BY_TAG_TYPE_SQL = _over_chain("""
SELECT substr(activity_tag, 1, 1) AS kind, count(*) AS stays,
       CAST(sum(duration) AS BIGINT) AS seconds, count(DISTINCT uid) AS users
FROM tagged_stays GROUP BY kind""")

DAILY_ACTIVE_USERS_SQL = _over_chain("""
SELECT date, count(DISTINCT uid) AS users, count(*) AS sightings
FROM scope_observations GROUP BY date""")

SIGHTINGS_BY_REGION_SQL = """
SELECT c.city, c.province, c.city_name, count(s.uid) AS sightings, count(DISTINCT s.uid) AS users
FROM cities c LEFT JOIN sightings s ON s.city = c.city AND s.province = c.province
GROUP BY c.city, c.province, c.city_name"""

ARRIVAL_DELAY_PROFILE_SQL = f"""
SELECT CAST(floor((epoch_us(recv_time) - epoch_us(t)) / 86400000000e0) AS BIGINT) AS delay_days,
       count(*) AS sightings, count(DISTINCT uid) AS users
FROM (SELECT uid, recv_time, {parsed_time_sql('stime')} AS t FROM sightings)
WHERE t IS NOT NULL GROUP BY delay_days"""

OD_CELLS_BY_HOUR_SQL = _over_chain("""
SELECT sloncol, slatcol, eloncol, elatcol, lpad(CAST(hour(stime) AS VARCHAR), 2, '0') AS shour,
       count(*) AS trips, count(DISTINCT uid) AS users
FROM trips WHERE etype IS NOT NULL
GROUP BY sloncol, slatcol, eloncol, elatcol, shour""")

STAY_DURATION_HISTOGRAM_SQL = _over_chain("""
SELECT kind, band, band_start_seconds, count(*) AS stays,
       CAST(sum(duration) AS BIGINT) AS seconds, count(DISTINCT uid) AS users
FROM (SELECT uid, duration, substr(activity_tag, 1, 1) AS kind,
             CASE WHEN duration < 3600 THEN '<1h' WHEN duration < 7200 THEN '1h-2h'
                  WHEN duration < 14400 THEN '2h-4h' WHEN duration < 28800 THEN '4h-8h'
                  ELSE '>=8h' END AS band,
             CAST(CASE WHEN duration < 3600 THEN 0 WHEN duration < 7200 THEN 3600
                       WHEN duration < 14400 THEN 7200 WHEN duration < 28800 THEN 14400
                       ELSE 28800 END AS BIGINT) AS band_start_seconds
      FROM tagged_stays)
GROUP BY kind, band, band_start_seconds""")


def home_work_distance_sql(cell_km: float) -> str:
    """Home-work pairs with their distance, for a cell size of ``cell_km``."""
    return _over_chain(f"""
SELECT uid, htype, wtype, hloncol, hlatcol, wloncol, wlatcol, steps AS cell_steps,
       steps * CAST('{cell_km!r}' AS DOUBLE) AS distance_km
FROM (SELECT *, sqrt(CAST(wloncol - hloncol AS DOUBLE) * CAST(wloncol - hloncol AS DOUBLE)
                     + CAST(wlatcol - hlatcol AS DOUBLE) * CAST(wlatcol - hlatcol AS DOUBLE)) AS steps
      FROM home_work_pairs)""")


QUARANTINE_REASONS_SQL = f"""
SELECT reason, date, count(*) AS sightings, count(DISTINCT uid) AS users
FROM (SELECT 'bad_stime' AS reason, date, uid FROM sightings
      WHERE {parsed_time_sql('stime')} IS NULL
      UNION ALL SELECT 'bad_date', date, uid FROM sightings
      WHERE NOT coalesce(regexp_full_match(date, '\\d{{8}}'), false)
      UNION ALL SELECT 'missing_poi_id', date, uid FROM sightings WHERE poi_id IS NULL
      UNION ALL SELECT 'missing_uid', date, uid FROM sightings WHERE uid IS NULL)
GROUP BY reason, date"""

USER_COVERAGE_PROFILE_SQL = _over_chain("""
SELECT s.uid, s.stays, d.days_count, coalesce(w.showdays_work, 0) AS showdays_work,
       c.grids_count, (d.days_count >= 20 AND c.grids_count >= 2) AS eligible
FROM (SELECT uid, count(*) AS stays FROM extract_stays GROUP BY uid) s
JOIN days_per_user d ON s.uid = d.uid
JOIN cells_per_user c ON s.uid = c.uid
LEFT JOIN weekdays_per_user w ON s.uid = w.uid""")


def commute_length_by_home_cell_sql(cell_km: float) -> str:
    """Users per primary home cell by commuting length band, for a cell size of ``cell_km``."""
    return f"""
SELECT hloncol, hlatcol, band, band_start_km, count(uid) AS users
FROM (SELECT uid, hloncol, hlatcol,
             CASE WHEN distance_km < 1e0 THEN '<1km' WHEN distance_km < 3e0 THEN '1-3km'
                  WHEN distance_km < 5e0 THEN '3-5km' WHEN distance_km < 10e0 THEN '5-10km'
                  WHEN distance_km < 20e0 THEN '10-20km' ELSE '>=20km' END AS band,
             CASE WHEN distance_km < 1e0 THEN 0e0 WHEN distance_km < 3e0 THEN 1e0
                  WHEN distance_km < 5e0 THEN 3e0 WHEN distance_km < 10e0 THEN 5e0
                  WHEN distance_km < 20e0 THEN 10e0 ELSE 20e0 END AS band_start_km
      FROM ({home_work_distance_sql(cell_km)}) d
      WHERE htype = 'H_0' AND wtype = 'W_0')
GROUP BY hloncol, hlatcol, band, band_start_km"""

STAY_TIME_BY_HOUR_SQL = _over_chain("""
SELECT kind, lpad(CAST((h + k) % 24 AS VARCHAR), 2, '0') AS hour,
       CAST(sum(least(e, 3600 * (k + 1)) - greatest(s, 3600 * k)) AS BIGINT) AS seconds,
       count(DISTINCT uid) AS users
FROM (SELECT uid, kind, h, s, e, unnest(range(greatest(CAST(ceil(e / 3600e0) AS BIGINT), 1))) AS k
      FROM (SELECT uid, substr(activity_tag, 1, 1) AS kind, hour(stime) AS h,
                   minute(stime) * 60 + second(stime) AS s,
                   minute(stime) * 60 + second(stime) + duration AS e
            FROM tagged_stays))
WHERE least(e, 3600 * (k + 1)) - greatest(s, 3600 * k) > 0
GROUP BY kind, hour""")


TRIPS_BY_KIND_AND_DISTANCE_SQL = _over_chain("""
SELECT substr(stype, 1, 1) AS from_kind, substr(etype, 1, 1) AS to_kind,
       CAST(ceil(0.5e0 * sqrt(CAST(power(eloncol - sloncol, 2) + power(elatcol - slatcol, 2) AS DOUBLE))) AS INTEGER) AS distance_km,
       count(*) AS trips
FROM trips GROUP BY ALL""")

NIGHT_POPULATION_BY_CELL_SQL = _over_chain("""
SELECT CAST(night AS DATE) AS night, loncol, latcol, count(DISTINCT uid) AS users
FROM (SELECT *, unnest(generate_series(date_trunc('day', stime), etime, INTERVAL 1 DAY)) AS night FROM extract_stays)
WHERE night + INTERVAL 3 HOUR >= stime AND night + INTERVAL 3 HOUR < etime
GROUP BY ALL""")
