"""DuckDB reference SQL for the non-iterative palette queries."""

from millrace.queries.images_sql import CHANNELS_CTE

_LATTICE_CTE = """
lattice AS (
    SELECT i::INT AS cluster_id, (64 * (i // 8))::INT AS r, (64 * (i // 2 % 4))::INT AS g,
           (128 * (i % 2))::INT AS b
    FROM range(32) t(i))
"""

STARTING_COLOURS = f"""
WITH {CHANNELS_CTE}, {_LATTICE_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY x, y) - 1 AS place,
           count(*) OVER (PARTITION BY image_id) AS n,
           row_number() OVER (PARTITION BY image_id, cell ORDER BY x, y) - 1 AS place_in_cell,
           count(*) OVER (PARTITION BY image_id, cell) AS c
    FROM (SELECT *, [red * 255 // 8192, green * 255 // 8192, blue * 255 // 8192] AS cell
          FROM channels)),
dense AS (
    SELECT image_id, red, green, blue,
           row_number() OVER (PARTITION BY image_id ORDER BY cell, j) - 1 AS place,
           count(*) OVER (PARTITION BY image_id) AS m
    FROM (SELECT *, 96 * c // n AS q, unnest(range(96 * c // n)) AS j FROM numbered)
    WHERE place_in_cell = j * (c // q)),
candidates AS (
    FROM dense UNION ALL
    SELECT image_id, red, green, blue, place, n FROM numbered ANTI JOIN dense USING (image_id))
SELECT image_id, 'stride' AS strategy, cluster_id, red, green, blue
FROM numbered JOIN lattice ON place = cluster_id * (n // 32)
UNION ALL SELECT image_id, 'lattice', cluster_id, r, g, b FROM numbered JOIN lattice ON place = 0
UNION ALL SELECT image_id, 'density', cluster_id, red, green, blue
          FROM candidates JOIN lattice ON place = cluster_id * m // 32
"""

LATTICE_FIT = f"""
WITH {CHANNELS_CTE}, {_LATTICE_CTE},
points AS (
    SELECT image_id, sqrt(red * red + green * green + blue * blue) / 256 AS size,
           (SELECT min(sqrt(pow(red - r, 2) + pow(green - g, 2) + pow(blue - b, 2))) FROM lattice)
           / 256 AS miss
    FROM channels)
SELECT image_id, count(*) AS n_points, sum(size) AS signal, sum(miss) AS noise,
       if(noise = 0, 'inf'::DOUBLE, signal / noise) AS snr
FROM points GROUP BY 1
"""
