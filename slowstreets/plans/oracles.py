"""SQL that states what some jobs return, for DuckDB over the same tables.

Each constant is plain SQL over the stored tables registered as views under their names;
tests compare the Spark job with it. Map lookups use DuckDB's map indexing, which yields
NULL for a missing key."""

ROAD_CLASS_FILTER_SQL = """
SELECT fid, osm_id, highway, name, tags['maxspeed'] AS maxspeed
FROM osm_line
WHERE highway IN ('residential', 'primary', 'secondary', 'tertiary')
"""

SPEED_FILTER_AS_WRITTEN_SQL = f"""
SELECT * FROM ({ROAD_CLASS_FILTER_SQL}) r
WHERE maxspeed IS NOT NULL AND maxspeed NOT IN ('30', 'DE:zone:30')
"""

SPEED_CLASSIFY_SQL = f"""
SELECT fid, osm_id, highway, name, maxspeed,
       CASE WHEN regexp_full_match(maxspeed, '[0-9]+(\\.[0-9]+)?') THEN CAST(maxspeed AS DOUBLE) END AS speed_kmh,
       CASE WHEN maxspeed IS NULL THEN TRUE
            WHEN regexp_full_match(maxspeed, '[0-9]+(\\.[0-9]+)?') THEN CAST(maxspeed AS DOUBLE) > 30
            ELSE maxspeed NOT IN ('DE:zone:30', 'DE:zone:20', 'walk', 'DE:living_street') END AS eligible
FROM ({ROAD_CLASS_FILTER_SQL}) r
"""

SPEED_TAG_PROFILE_SQL = f"""
SELECT maxspeed, count(*) AS roads,
       count(*) FILTER (WHERE maxspeed IS NOT NULL AND maxspeed NOT IN ('30', 'DE:zone:30')) AS as_written,
       count(*) FILTER (WHERE eligible) AS documented
FROM ({SPEED_CLASSIFY_SQL}) c
GROUP BY maxspeed
"""

_FACILITY = """(amenity IN ('school', 'kindergarten', 'childcare', 'nursing_home', 'hospital')
    OR (amenity = 'social_facility' AND tags['social_facility:for'] = 'senior')
    OR leisure = 'playground')"""
_CROSSING = """(highway = 'crossing' AND (tags['crossing'] = 'zebra' OR tags['crossing_ref'] = 'zebra'))"""
_HOUSING = """(building IN ('residential', 'apartments', 'house', 'terrace'))"""

FACILITY_TRIGGERS_SQL = f"""
SELECT 'polygon' AS layer, fid, osm_id, 'social_facilities' AS type, 50.0 AS radius_m FROM osm_polygon WHERE {_FACILITY}
UNION ALL
SELECT 'point', fid, osm_id, 'social_facilities', 50.0 FROM osm_point WHERE {_FACILITY}
"""

CROSSING_TRIGGERS_SQL = f"""
SELECT 'point' AS layer, fid, osm_id, 'social_facilities' AS type, 50.0 AS radius_m FROM osm_point WHERE {_CROSSING}
UNION ALL
SELECT 'line', fid, osm_id, 'social_facilities', 50.0 FROM osm_line WHERE {_CROSSING}
"""

HOUSING_TRIGGERS_SQL = f"""
SELECT 'polygon' AS layer, fid, osm_id, 'noise_protection' AS type, 15.0 AS radius_m FROM osm_polygon WHERE {_HOUSING}
UNION ALL
SELECT 'point', fid, osm_id, 'noise_protection', 15.0 FROM osm_point WHERE {_HOUSING}
"""

TRIGGER_OBJECTS_SQL = f"""
{FACILITY_TRIGGERS_SQL}
UNION ALL
{CROSSING_TRIGGERS_SQL}
UNION ALL
{HOUSING_TRIGGERS_SQL}
"""

ANALYSIS_WINDOW_BOX_SQL = """
SELECT window_id,
       radians(west) * 6378137.0 AS xmin, ln(tan(pi() / 4 + radians(south) / 2)) * 6378137.0 AS ymin,
       radians(east) * 6378137.0 AS xmax, ln(tan(pi() / 4 + radians(north) / 2)) * 6378137.0 AS ymax
FROM analysis_windows
"""

OVERVIEW_ROADS_SQL = """
SELECT fid, osm_id, highway, name, tags, way FROM osm_line
WHERE highway IN ('motorway', 'motorway_link', 'trunk', 'trunk_link', 'primary', 'primary_link',
                  'secondary', 'secondary_link')
   OR map_contains(tags, 'railway') OR tags['boundary'] = 'administrative'
"""

ROAD_IDS_SQL = f"""
SELECT fid, row_number() OVER (ORDER BY osm_id, fid) AS id FROM ({ROAD_CLASS_FILTER_SQL}) r
"""

_CURRENT_NODES = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_nodes
) WHERE rn = 1 AND visible
"""

LOAD_NODES_SQL = f"""
SELECT id, version, ts, changeset, uid, "user", lon, lat, tags FROM ({_CURRENT_NODES})
WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
"""

NODES_TO_MERCATOR_SQL = f"""
SELECT id, radians(lon) * 6378137.0 AS x, ln(tan(pi() / 4 + radians(lat) / 2)) * 6378137.0 AS y
FROM ({LOAD_NODES_SQL})
"""

NODE_ID_VIOLATIONS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT version) AS versions, count(*) - count(DISTINCT version) AS repeats
FROM osm_nodes GROUP BY id HAVING count(*) > 1
"""

LOAD_WAYS_SQL = """
SELECT id, version, ts, changeset, uid, "user", refs, tags FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_ways
) WHERE rn = 1 AND visible AND len(list_distinct(refs)) >= 2
"""

LOAD_RELATIONS_SQL = """
SELECT id, version, ts, changeset, uid, "user", members, tags FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_relations
) WHERE rn = 1 AND visible AND len(members) > 0
"""

MISSING_WAY_NODES_SQL = f"""
SELECT w.id AS way_id, CAST(u.pos - 1 AS INTEGER) AS pos, u.node_id
FROM ({LOAD_WAYS_SQL}) w, unnest(w.refs) WITH ORDINALITY AS u(node_id, pos)
WHERE u.node_id NOT IN (SELECT id FROM ({LOAD_NODES_SQL}))
"""

ORACLES = {
    "road_class_filter": ROAD_CLASS_FILTER_SQL,
    "speed_filter_as_written": SPEED_FILTER_AS_WRITTEN_SQL,
    "speed_classify": SPEED_CLASSIFY_SQL,
    "speed_tag_profile": SPEED_TAG_PROFILE_SQL,
    "facility_triggers": FACILITY_TRIGGERS_SQL,
    "crossing_triggers": CROSSING_TRIGGERS_SQL,
    "housing_triggers": HOUSING_TRIGGERS_SQL,
    "trigger_objects": TRIGGER_OBJECTS_SQL,
    "analysis_window_box": ANALYSIS_WINDOW_BOX_SQL,
    "overview_roads": OVERVIEW_ROADS_SQL,
    "road_ids": ROAD_IDS_SQL,
    "load_nodes": LOAD_NODES_SQL,
    "nodes_to_mercator": NODES_TO_MERCATOR_SQL,
    "node_id_violations": NODE_ID_VIOLATIONS_SQL,
    "load_ways": LOAD_WAYS_SQL,
    "load_relations": LOAD_RELATIONS_SQL,
    "missing_way_nodes": MISSING_WAY_NODES_SQL,
}


def _utm(x: str, y: str) -> tuple[str, str]:
    from ..functions.projection import sql_mercator_to_utm

    return sql_mercator_to_utm(x, y, double="")


def _point_segment(px, py, ax, ay, bx, by) -> str:
    l2 = f"(({bx} - {ax}) * ({bx} - {ax}) + ({by} - {ay}) * ({by} - {ay}))"
    t = (f"greatest(0.0, least(1.0, CASE WHEN {l2} > 0 THEN (({px} - {ax}) * ({bx} - {ax}) + ({py} - {ay}) * ({by} - {ay}))"
         f" / {l2} ELSE 0.0 END))")
    return f"sqrt(pow({ax} + {t} * ({bx} - {ax}) - {px}, 2) + pow({ay} + {t} * ({by} - {ay}) - {py}, 2))"


def _cross(ax, ay, bx, by, cx, cy) -> str:
    return f"(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"


def _segment_distance() -> str:
    a, b, c, d = ("e.ax", "e.ay"), ("e.ex", "e.ey"), ("t.ax", "t.ay"), ("t.ex", "t.ey")
    crossing = (f"({_cross(*a, *b, *c)} * {_cross(*a, *b, *d)} < 0 AND "
                f"{_cross(*c, *d, *a)} * {_cross(*c, *d, *b)} < 0)")
    ends = ", ".join([_point_segment(*a, *c, *d), _point_segment(*b, *c, *d), _point_segment(*c, *a, *b),
                      _point_segment(*d, *a, *b)])
    return f"CASE WHEN {crossing} THEN 0.0 ELSE least({ends}) END"


_VX, _VY = _utm("v.pt.x", "v.pt.y")

_DOCUMENTED_MAIN_ROADS = """
SELECT fid, osm_id, way FROM osm_line
WHERE highway IN ('primary', 'secondary', 'tertiary')
  AND (tags['maxspeed'] IS NULL
       OR (regexp_full_match(tags['maxspeed'], '[0-9]+(\\.[0-9]+)?') AND CAST(tags['maxspeed'] AS DOUBLE) > 30)
       OR (NOT regexp_full_match(tags['maxspeed'], '[0-9]+(\\.[0-9]+)?')
           AND tags['maxspeed'] NOT IN ('DE:zone:30', 'DE:zone:20', 'walk', 'DE:living_street')))
"""

_AS_WRITTEN_ROADS = """
SELECT fid, osm_id, way FROM osm_line
WHERE highway IN ('residential', 'primary', 'secondary', 'tertiary')
  AND tags['maxspeed'] IS NOT NULL AND tags['maxspeed'] NOT IN ('30', 'DE:zone:30')
"""


def _proximity_sql(roads: str) -> str:
    """Brute force: every road edge against every trigger edge near it, plus the even-odd
    test of each road part's first vertex against polygon triggers."""
    return f"""
WITH roads AS ({roads}),
trig AS (SELECT DISTINCT layer, fid, type, radius_m FROM ({TRIGGER_OBJECTS_SQL}) x),
geo AS (SELECT 'point' AS layer, fid, way FROM osm_point UNION ALL SELECT 'line', fid, way FROM osm_line
        UNION ALL SELECT 'polygon', fid, way FROM osm_polygon),
rv AS (SELECT r.fid, r.osm_id, p.pi, v.vi, {_VX} AS x, {_VY} AS y
       FROM roads r, unnest(r.way.parts) WITH ORDINALITY AS p(part, pi), unnest(p.part) WITH ORDINALITY AS v(pt, vi)),
tv AS (SELECT t.layer, t.fid, t.type, t.radius_m, p.pi, v.vi, {_VX} AS x, {_VY} AS y
       FROM trig t JOIN geo g USING (layer, fid), unnest(g.way.parts) WITH ORDINALITY AS p(part, pi),
            unnest(p.part) WITH ORDINALITY AS v(pt, vi)),
re AS (SELECT a.fid, a.osm_id, a.x AS ax, a.y AS ay, b.x AS ex, b.y AS ey FROM rv a JOIN rv b
         ON a.fid = b.fid AND a.pi = b.pi AND b.vi = a.vi + 1
       UNION ALL SELECT fid, osm_id, x, y, x, y FROM rv),
te AS (SELECT a.layer, a.fid, a.type, a.radius_m, a.x AS ax, a.y AS ay, b.x AS ex, b.y AS ey FROM tv a JOIN tv b
         ON a.layer = b.layer AND a.fid = b.fid AND a.type = b.type AND a.pi = b.pi AND b.vi = a.vi + 1
       UNION ALL SELECT layer, fid, type, radius_m, x, y, x, y FROM tv),
near AS (SELECT e.fid AS road_fid, e.osm_id AS road_osm_id, t.layer, t.fid AS tfid, t.type, t.radius_m,
                {_segment_distance()} AS d
         FROM re e JOIN te t
           ON least(e.ax, e.ex) <= greatest(t.ax, t.ex) + t.radius_m AND least(t.ax, t.ex) - t.radius_m <= greatest(e.ax, e.ex)
          AND least(e.ay, e.ey) <= greatest(t.ay, t.ey) + t.radius_m AND least(t.ay, t.ey) - t.radius_m <= greatest(e.ay, e.ey)),
ring AS (SELECT * FROM te WHERE layer = 'polygon' AND (ax != ex OR ay != ey)),
inside AS (SELECT v.fid AS road_fid, v.osm_id AS road_osm_id, g.layer, g.fid AS tfid, g.type, g.radius_m, 0.0 AS d
           FROM rv v JOIN ring g ON (g.ay > v.y) != (g.ey > v.y)
            AND v.x < (g.ex - g.ax) * (v.y - g.ay) / (g.ey - g.ay) + g.ax
           WHERE v.vi = 1
           GROUP BY v.fid, v.osm_id, v.pi, g.layer, g.fid, g.type, g.radius_m HAVING count(*) % 2 = 1)
SELECT road_fid, road_osm_id, layer AS trigger_layer, tfid AS trigger_fid, type, radius_m, min(d) AS distance_m
FROM (SELECT * FROM near UNION ALL SELECT * FROM inside) x
GROUP BY road_fid, road_osm_id, layer, tfid, type, radius_m
HAVING min(d) <= radius_m
"""


PROXIMITY_PAIRS_SQL = _proximity_sql(_DOCUMENTED_MAIN_ROADS)
PROXIMITY_PAIRS_AS_WRITTEN_SQL = _proximity_sql(_AS_WRITTEN_ROADS)

ORACLES["proximity_pairs"] = PROXIMITY_PAIRS_SQL
ORACLES["proximity_pairs_as_written"] = PROXIMITY_PAIRS_AS_WRITTEN_SQL
