"""The clean ingest outputs as DuckDB SQL, to check the ingest jobs against."""

from __future__ import annotations

from dwellkit.plans.analysis_sql import parsed_time_sql

INGEST_SIGHTINGS_SQL = f"""
SELECT uid, {parsed_time_sql('stime')} AS stime, date, poi_id, city, province, recv_time
FROM (SELECT DISTINCT uid, stime, date, poi_id, city, province, recv_time FROM sightings)
WHERE {parsed_time_sql('stime')} IS NOT NULL AND regexp_full_match(date, '\\d{{8}}')
  AND poi_id IS NOT NULL AND uid IS NOT NULL"""

INGEST_USER_POIS_SQL = """
SELECT DISTINCT uid, poi_id, weighted_centroid_lon, weighted_centroid_lat, province, city
FROM user_pois
WHERE uid IS NOT NULL AND poi_id IS NOT NULL
  AND isfinite(weighted_centroid_lon) AND weighted_centroid_lon BETWEEN -180e0 AND 180e0
  AND isfinite(weighted_centroid_lat) AND weighted_centroid_lat BETWEEN -90e0 AND 90e0
  AND NOT (weighted_centroid_lon = 0e0 AND weighted_centroid_lat = 0e0)"""
