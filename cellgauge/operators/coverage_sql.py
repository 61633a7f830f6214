"""Reference SQL (DuckDB) for the coverage queries, used by the tests."""

from __future__ import annotations

_KEY = (
    "concat_ws('-', coalesce(mcc, 'None'), coalesce(mnc, 'None'), coalesce(lac, 'None'), coalesce(cell_id, 'None'))"
)
_NUM = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _coord(x: str) -> str:
    s = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    v = f"(CASE WHEN regexp_matches({s}, {_NUM}) THEN TRY_CAST({s} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


COVERAGE_CHAIN_SQL = f"""
WITH cells AS (
  SELECT profile_id, {_KEY} AS cell_key, min(cell_id) AS cell_id,
         round_even(avg(rsrp) * 100, 0) / 100 AS avg_rsrp, count(*)::BIGINT AS samples
  FROM call_records WHERE rsrp IS NOT NULL AND cell_id IS NOT NULL GROUP BY profile_id, 2),
wanted AS (SELECT DISTINCT cell_key FROM cells),
up AS (SELECT cell_key, line_no, {_coord('lat')} AS lat, {_coord('lon')} AS lon FROM (
         SELECT *, row_number() OVER (PARTITION BY cell_key ORDER BY line_no DESC) AS rn
         FROM location_uploads WHERE cell_key IS NOT NULL AND cell_key <> '') WHERE rn = 1),
tw AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mcc, mnc, lac, cell_id
         ORDER BY updated_at DESC NULLS LAST, samples DESC NULLS LAST, lat, lon) AS rn FROM towers) WHERE rn = 1),
tk AS (SELECT cell_key, TRY_CAST(split_part(cell_key, '-', 1) AS BIGINT) AS a,
              TRY_CAST(split_part(cell_key, '-', 2) AS BIGINT) AS b, TRY_CAST(split_part(cell_key, '-', 3) AS BIGINT) AS c,
              TRY_CAST(split_part(cell_key, '-', 4) AS BIGINT) AS d
       FROM wanted WHERE regexp_matches(cell_key, '^[0-9]+-[0-9]+-[0-9]+-[0-9]+$')),
found AS (SELECT tk.cell_key, tw.lat, tw.lon FROM tk JOIN tw ON tw.mcc = tk.a AND tw.mnc = tk.b AND tw.lac = tk.c
          AND tw.cell_id = tk.d),
tiers AS (SELECT cell_key, lat, lon, source, 1 AS tier FROM cell_locations
          UNION ALL SELECT cell_key, lat, lon, 'user_csv', 2 FROM up
          UNION ALL SELECT cell_key, lat, lon, 'tower_table', 3 FROM found),
resolved AS (SELECT cell_key, arg_min(lat, tier) AS lat, arg_min(lon, tier) AS lon, arg_min(source, tier) AS source,
                    min(tier)::INTEGER AS tier
             FROM tiers WHERE lat IS NOT NULL AND lon IS NOT NULL AND cell_key IN (SELECT cell_key FROM wanted)
             GROUP BY 1),
points AS (SELECT c.profile_id, c.cell_key, c.cell_id, c.avg_rsrp, c.samples, r.lat, r.lon,
  CASE WHEN c.avg_rsrp >= -70 THEN 'Excellent' WHEN c.avg_rsrp >= -90 THEN 'Good' WHEN c.avg_rsrp >= -110 THEN 'Fair'
       WHEN c.avg_rsrp >= -120 THEN 'Poor' ELSE 'Very Poor' END AS quality,
  6 + least(c.samples, 20) / 4.0 AS radius
  FROM cells c JOIN resolved r USING (cell_key)),
upserted AS (SELECT cell_key, lat, lon, source, updated_at FROM cell_locations
             WHERE cell_key NOT IN (SELECT cell_key FROM resolved WHERE tier > 1)
             UNION ALL SELECT cell_key, lat, lon, source, TIMESTAMP '2026-01-02 00:00:00' FROM resolved WHERE tier > 1)
"""

SCAN_CELL_LOCATIONS_SQL = COVERAGE_CHAIN_SQL + "SELECT cell_key, line_no, lat, lon FROM up"
TOWER_LOOKUP_SQL = COVERAGE_CHAIN_SQL + "SELECT cell_key, lat, lon FROM found"
RESOLVE_CELL_LOCATIONS_SQL = COVERAGE_CHAIN_SQL + "SELECT cell_key, lat, lon, source, tier FROM resolved"
UPSERT_CELL_LOCATIONS_SQL = COVERAGE_CHAIN_SQL + "SELECT * FROM upserted"
COVERAGE_POINTS_SQL = COVERAGE_CHAIN_SQL + """
SELECT *, CASE quality WHEN 'Excellent' THEN 'green' WHEN 'Good' THEN 'lightgreen' WHEN 'Fair' THEN 'orange'
  WHEN 'Poor' THEN 'red' ELSE 'darkred' END AS color FROM points"""
COVERAGE_CENTER_SQL = COVERAGE_CHAIN_SQL + """
SELECT profile_id, avg(lat) AS center_lat, avg(lon) AS center_lon, count(*)::BIGINT AS cells FROM points GROUP BY 1"""
COVERAGE_REPORT_SQL = COVERAGE_CHAIN_SQL + """
SELECT m.profile_id, m.cells::BIGINT AS cells, coalesce(p.located, 0)::BIGINT AS located,
       (m.cells - coalesce(p.located, 0))::BIGINT AS unresolved, p.center_lat, p.center_lon
FROM (SELECT profile_id, count(*) AS cells FROM cells GROUP BY 1) m
LEFT JOIN (SELECT profile_id, count(*) AS located, avg(lat) AS center_lat, avg(lon) AS center_lon
           FROM points GROUP BY 1) p USING (profile_id)"""
COVERAGE_TILES_SQL = COVERAGE_CHAIN_SQL + f"""
, located AS (
  SELECT r.cell_key, r.rsrp, l.lon, radians(l.lat) AS p
  FROM (SELECT {_KEY} AS cell_key, rsrp FROM call_records WHERE isfinite(rsrp) AND cell_id IS NOT NULL) r
  JOIN resolved l USING (cell_key) WHERE l.lat BETWEEN -85.0511 AND 85.0511 AND l.lon >= -180 AND l.lon < 180)
SELECT z.zoom::INTEGER AS zoom, floor(2 ** z.zoom * (lon + 180) / 360)::INTEGER AS x,
       floor(2 ** z.zoom * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2)::INTEGER AS y, count(DISTINCT cell_key) AS cells,
       count(*) AS readings, count(*) FILTER (WHERE rsrp <= -100) AS weak, round_even(avg(rsrp) * 100, 0) / 100 AS avg_rsrp
FROM located, range(13) z(zoom) GROUP BY 1, 2, 3"""
