"""Plans that report on air traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.analytics import network, summaries, traffic
from aerolake.plans import sql
from aerolake.plans.replay import build_archive_matches
from aerolake.scratch import new_scratch_path
from aerolake.sources.archive import Archive


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic density on a one-degree grid."""
    return traffic.build_density_grid(Archive(spark, data_dir).states)


TRAFFIC_DENSITY_GRID_SQL = f"""
SELECT {sql.date_of("time_position")} AS date, floor(latitude)::INT AS cell_lat,
       floor(longitude)::INT AS cell_lon, count(*) AS states, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (on_ground) AS grounded, avg(baro_altitude) AS mean_altitude
FROM (SELECT DISTINCT * FROM plane_states) WHERE latitude + longitude IS NOT NULL GROUP BY ALL
"""


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split aircraft tracks into flight legs and compute their distance and route efficiency."""
    return traffic.legs(Archive(spark, data_dir).states)


FLIGHT_LEGS_SQL = f"""
WITH steps AS (
    SELECT *, row_number() OVER track AS place,
           coalesce(time_position::BIGINT - lag(time_position) OVER track > 5400, true) AS departs,
           lag(latitude) OVER track AS lat, lag(longitude) OVER track AS lon
    FROM (SELECT DISTINCT * FROM plane_states)
    WHERE NOT on_ground AND time_position + latitude + longitude IS NOT NULL
    WINDOW track AS (PARTITION BY icao24, callsign ORDER BY time_position, state_id)),
legs AS (
    SELECT icao24, callsign, min(time_position) AS start_time, max(time_position) AS end_time,
           count(*) AS fixes, sum({sql.PAIR_DISTANCE_KM}) FILTER (NOT departs) AS path_km,
           arg_min(latitude, place) AS lat1, arg_min(longitude, place) AS lon1,
           arg_max(latitude, place) AS lat2, arg_max(longitude, place) AS lon2
    FROM (SELECT *, sum(departs::INT) OVER (PARTITION BY icao24, callsign ORDER BY place) AS leg
          FROM steps)
    GROUP BY icao24, callsign, leg)
SELECT * EXCLUDE (lat1, lon1, lat2, lon2), {sql.km("lat1", "lon1", "lat2", "lon2")} AS direct_km,
       direct_km / nullif(path_km, 0) AS efficiency
FROM legs WHERE fixes >= 2
"""


def traffic_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airfield areas as connected components of cells with dense low-altitude traffic."""
    return traffic.find_hotspots(Archive(spark, data_dir).states)


TRAFFIC_HOTSPOTS_SQL = """
WITH RECURSIVE dense AS MATERIALIZED (
    SELECT floor(latitude * 4)::INT AS cell_y, floor(longitude * 4)::INT AS cell_x,
           count(DISTINCT icao24) AS aircraft
    FROM plane_states WHERE latitude + longitude IS NOT NULL AND (on_ground OR baro_altitude < 1000)
    GROUP BY ALL HAVING aircraft >= 3),
reached(y, x, origin) AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] FROM dense
    UNION SELECT cell_y, cell_x, origin FROM reached
    JOIN dense ON cell_y BETWEEN y - 1 AND y + 1 AND cell_x BETWEEN x - 1 AND x + 1)
SELECT cell_y, cell_x, aircraft, smallest[1] AS hotspot_y, smallest[2] AS hotspot_x,
       count(*) OVER (PARTITION BY smallest) AS hotspot_cells
FROM (SELECT y AS cell_y, x AS cell_x, min(origin) AS smallest FROM reached GROUP BY ALL)
JOIN dense USING (cell_y, cell_x)
"""


def city_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count take-offs and landings per city and day, in total and during storms."""
    return network.count_movements(
        build_archive_matches(spark, data_dir, ["on_ground"])
    )


CITY_MOVEMENTS_SQL = f"""WITH {sql.MATCHES}
SELECT city_id, run_at::DATE AS date, count(*) FILTER (takeoff) AS takeoffs,
       count(*) FILTER (NOT takeoff) AS landings,
       count(*) FILTER (takeoff AND stormy) AS storm_takeoffs,
       count(*) FILTER (NOT takeoff AND stormy) AS storm_landings
FROM (SELECT ground.*, air.run_at > ground.run_at AS takeoff
      FROM matches ground JOIN matches air USING (icao24)
      WHERE ground.on_ground AND NOT air.on_ground
        AND abs(date_diff('hour', ground.run_at, air.run_at)) = 1)
GROUP BY ALL
"""


def city_traffic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's PageRank in the traffic graph."""
    return network.compute_city_pagerank(build_archive_matches(spark, data_dir, []))


_MOVES_CTE = f"""{sql.MATCHES},
moves AS MATERIALIZED (
    SELECT city_id AS src, lead(city_id) OVER track AS dst,
           NOT (stormy OR lead(stormy) OVER track) AS calm
    FROM matches WINDOW track AS (PARTITION BY icao24 ORDER BY run_at) QUALIFY src <> dst)
"""

CITY_TRAFFIC_RANK_SQL = f"""WITH RECURSIVE {_MOVES_CTE},
cities AS MATERIALIZED (
    SELECT city_id, count(*) FILTER (city_id = dst) AS moves_in,
           count(*) FILTER (city_id = src) AS moves_out, count(*) OVER () AS n
    FROM (SELECT *, unnest([src, dst]) AS city_id FROM moves) GROUP BY city_id),
shares AS MATERIALIZED (
    SELECT src, dst, 1 / moves_out AS share FROM moves JOIN cities ON city_id = src
    UNION ALL SELECT city_id, city_id, 0 FROM cities
    UNION ALL SELECT city_id, unnest((SELECT list(city_id) FROM cities)), 1 / n
    FROM cities WHERE moves_out = 0),
scores(iteration, city_id, n, score) AS (
    SELECT 0, city_id, n, 1 / n FROM cities
    UNION ALL SELECT iteration + 1, dst, n, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN shares ON src = city_id WHERE iteration < 20 GROUP BY iteration, dst, n)
SELECT city_id, moves_in, moves_out, score
FROM cities JOIN scores USING (city_id) WHERE iteration = 20
"""


def hub_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's hop count from the busiest city, over all edges and storm-free edges."""
    return network.compute_hops_from_hub(build_archive_matches(spark, data_dir, []))


HUB_REACH_SQL = f"""WITH RECURSIVE {_MOVES_CTE},
hub AS (SELECT city_id FROM matches GROUP BY city_id ORDER BY count(*) DESC, city_id LIMIT 1),
reached(city_id, only_calm, steps) USING KEY (city_id, only_calm) AS (
    SELECT city_id, unnest([false, true]), 0 FROM hub
    UNION ALL SELECT DISTINCT dst, r.only_calm, r.steps + 1
    FROM reached r JOIN moves ON src = r.city_id AND (calm OR NOT r.only_calm)
    ANTI JOIN recurring.reached known ON known.city_id = dst AND known.only_calm = r.only_calm)
SELECT city_id, min(steps) AS hops, min(steps) FILTER (only_calm) AS calm_hops
FROM reached GROUP BY city_id
"""


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft per region from stored sketches, daily and across all days."""
    table = summaries.sketch_table(new_scratch_path(spark, "sketches"))
    table.append(
        summaries.aircraft_sketches(Archive(spark, data_dir).states), "history"
    )
    return summaries.estimate_distinct_aircraft(table.read(spark))


def approx_flight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate altitude, speed and climb rate quantiles per country."""
    return summaries.estimate_flight_quantiles(Archive(spark, data_dir).states)


def approx_busy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest one-degree cells in bounded memory."""
    return summaries.find_busy_cells(Archive(spark, data_dir).states)


APPROX_BUSY_CELLS_SQL = """
SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, count(*) AS states
FROM plane_states WHERE latitude + longitude IS NOT NULL
GROUP BY 1, 2 QUALIFY states >= 3e-4 * sum(states) OVER ()
"""
