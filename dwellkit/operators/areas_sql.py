"""Typical days, home tours and moves, activity areas and anonymous flows as DuckDB SQL, to check the jobs against."""

from __future__ import annotations

from dwellkit.plans.analysis_sql import stages, with_stages

TYPICAL_DAY_SQL = with_stages("""
SELECT reindex, day_kind, hour, activity_tag, seconds, seconds / total AS share, '202311' AS period
FROM (SELECT *, sum(seconds) OVER (PARTITION BY reindex, day_kind, hour) AS total,
             row_number() OVER (PARTITION BY reindex, day_kind, hour
                                ORDER BY seconds DESC, strpos('HWO', activity_tag[1]), CAST(activity_tag[3:] AS INT)) AS place
      FROM (SELECT reindex, CASE WHEN isodow(h) < 6 THEN 'weekday' ELSE 'weekend' END AS day_kind,
                   lpad(CAST(hour(h) AS VARCHAR), 2, '0') AS hour, activity_tag,
                   CAST(sum(epoch(least(etime, h + INTERVAL 1 HOUR) - greatest(stime, h))) AS BIGINT) AS seconds
            FROM (SELECT *, unnest(generate_series(date_trunc('hour', stime), etime, INTERVAL 1 HOUR)) AS h FROM tag_stays)
            WHERE h < etime GROUP BY ALL))
WHERE place = 1""", stages())

ACTIVITY_AREAS_SQL = with_stages("""
SELECT * FROM (
WITH RECURSIVE cells AS (SELECT loncol, latcol, sum(duration) AS seconds FROM extract_stays GROUP BY ALL),
busy AS (SELECT * FROM cells c WHERE 2 * coalesce((SELECT sum(seconds) FROM cells d WHERE d.seconds > c.seconds), 0)
                                     < (SELECT sum(seconds) FROM cells)),
reached AS (SELECT loncol, latcol, loncol AS x, latcol AS y FROM busy
            UNION SELECT r.loncol, r.latcol, b.loncol, b.latcol FROM reached r
            JOIN busy b ON abs(b.loncol - r.x) <= 1 AND abs(b.latcol - r.y) <= 1),
named AS (SELECT r.x, r.y, arg_min((b.loncol, b.latcol), (-b.seconds, b.loncol, b.latcol)) AS main
          FROM reached r JOIN busy b USING (loncol, latcol) GROUP BY ALL)
SELECT main[1] AS loncol, main[2] AS latcol, count(DISTINCT (x, y)) AS cells, CAST(sum(duration) AS BIGINT) AS seconds,
       count(DISTINCT uid) AS users
FROM named JOIN extract_stays s ON s.loncol = x AND s.latcol = y GROUP BY main)""", stages())

_ENDS = ("hloncol", "hlatcol", "wloncol", "wlatcol")


def _released(size: int) -> str:
    """Give ``size`` to the users without one whose flow has ten users in blocks of that size."""
    blocks = ", ".join(f"floor({c} / {size}.0)" for c in _ENDS)
    return f"""sized_{size} AS (SELECT uid, {', '.join(_ENDS)},
    CASE WHEN size IS NULL AND count(*) OVER (PARTITION BY size, {blocks}) >= 10 THEN {size} ELSE size END AS size
    FROM {'all_users' if size == 1 else f'sized_{size // 2}'})"""


ANONYMOUS_FLOWS_SQL = with_stages(f"""
SELECT * FROM (
WITH all_users AS (SELECT *, CAST(NULL AS INT) AS size FROM home_work_pairs WHERE htype = 'H_0' AND wtype = 'W_0'),
{', '.join(_released(2 ** k) for k in range(6))},
few AS (SELECT count(*) FILTER (WHERE size IS NULL) BETWEEN 1 AND 9 AS few, max(size) AS largest FROM sized_32),
final AS (SELECT * REPLACE (CASE WHEN few AND size = largest THEN NULL ELSE size END AS size)
          FROM sized_32, few WHERE NOT few OR largest IS NOT NULL)
SELECT size, {', '.join(f'CAST(size * floor({c} / size) AS INT) AS {c}' for c in _ENDS)}, count(*) AS users
FROM final GROUP BY ALL)""", stages())

HOME_TOURS_SQL = with_stages("""
SELECT h.uid, h.etime AS stime, h.back AS etime, count(*) AS stops, CASE WHEN bool_or(s.activity_tag[1] = 'W') THEN 'W' ELSE 'O' END AS purpose,
       max(sqrt((s.loncol - h.loncol) ** 2 + (s.latcol - h.latcol) ** 2)) * 0.5 AS max_km
FROM (SELECT *, lead(stime) OVER (PARTITION BY uid ORDER BY stime) AS back FROM tag_stays WHERE activity_tag[1] = 'H') h
JOIN tag_stays s ON s.uid = h.uid AND s.stime > h.stime AND s.stime < h.back
GROUP BY h.uid, h.etime, h.back""", stages())

HOME_MOVES_SQL = with_stages("""
SELECT f.loncol AS from_loncol, f.latcol AS from_latcol, t.loncol AS to_loncol, t.latcol AS to_latcol, count(*) AS users, '202312' AS period
FROM (SELECT * FROM nov_home_places WHERE activity_tag = 'H_0') f
FULL JOIN (SELECT * FROM dec_home_places WHERE activity_tag = 'H_0') t ON f.uid = t.uid GROUP BY ALL""",
    [("sightings", "SELECT * FROM main.sightings UNION ALL SELECT * FROM sightings_december")],
    stages(("202311",), p="nov_"), stages(("202312",), p="dec_"))
