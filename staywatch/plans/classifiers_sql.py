"""Brute-force DuckDB reference queries for the exact k-NN jobs with default parameters."""

_POINTS_CTE = """
WITH points AS (
    SELECT row_id, target, [f01, f02, f03, f04, f05, f06, f07, f08, f09, f10, f11, f12] AS point FROM labelled_matrix
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN point])
), known AS (SELECT * FROM points WHERE isfinite(target))"""

NEIGHBOUR_VOTES = f"""{_POINTS_CTE},
nearest AS (
    SELECT asked.row_id, known.row_id AS neighbour_id, known.target,
           row_number() OVER (PARTITION BY asked.row_id ORDER BY list_distance(asked.point, known.point), known.row_id)
           AS place
    FROM points asked JOIN known ON asked.row_id <> known.row_id WHERE asked.target IS NULL QUALIFY place <= 3
), winners AS (
    SELECT row_id, target AS prediction, count(*)::INTEGER AS votes FROM nearest GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY votes DESC, target) = 1
)
SELECT row_id, list(neighbour_id ORDER BY place) AS neighbour_ids, prediction, votes
FROM nearest JOIN winners USING (row_id) GROUP BY row_id, prediction, votes
"""

LEAVE_ONE_OUT_ACCURACY = f"""{_POINTS_CTE},
nearest AS (
    SELECT asked.row_id, asked.target AS truth, known.target,
           row_number() OVER (PARTITION BY asked.row_id ORDER BY list_distance(asked.point, known.point), known.row_id)
           AS place
    FROM known asked JOIN known ON asked.row_id <> known.row_id QUALIFY place <= 9
), winners AS (
    SELECT k, row_id, truth, target FROM (SELECT *, unnest([1, 3, 5, 7, 9]) AS k FROM nearest) WHERE place <= k
    GROUP BY 1, 2, 3, 4 QUALIFY row_number() OVER (PARTITION BY k, row_id ORDER BY count(*) DESC, target) = 1
)
SELECT k, count(*) AS n_rows, count(*) FILTER (truth = target) AS n_correct, n_correct / n_rows AS accuracy
FROM winners GROUP BY 1
"""
