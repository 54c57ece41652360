"""DuckDB queries that reproduce the results of :mod:`offerlake.plans.bronze`."""

from offerlake.plans.text_sql import utc_date

LANDED_FOLDERS = f"""
SELECT board, {utc_date("run_at")} AS run_date, count(*) AS records, count(DISTINCT run_at) AS runs,
    count(DISTINCT id) AS distinct_ids, count(*) - count(description) AS null_descriptions,
    coalesce(sum(length(description)), 0)::BIGINT AS description_chars
FROM bronze_offers
GROUP BY ALL
"""

EXPECTED_BOARDS = """
FROM (VALUES
    (1, 'adzuna', 50, 30), (2, 'france_travail', 200, 20), (3, 'arbeitnow', 100, 30), (4, 'findwork', 100, 30),
    (5, 'themuse', 50, 30), (6, 'linkedin', 0, 100), (7, 'jsearch', 20, 50), (8, 'remotive', 10, 50),
    (9, 'jobicy', 5, 50)
) AS expected (place, board, minimum, drop_limit)
"""

_RUN_COUNTS = f"""
SELECT *, (SELECT count(*) FROM bronze_offers b WHERE b.run_at = g.run_at AND b.board = g.board) AS offer_count
FROM (
    SELECT run_at, unnest((SELECT list(e) FROM ({EXPECTED_BOARDS}) e), recursive := true)
    FROM bronze_offers GROUP BY run_at
) g
"""

SOURCE_VOLUMES = f"""
SELECT run_at, board, offer_count, minimum,
    CASE WHEN offer_count = 0 AND minimum > 0 THEN 'ZERO' WHEN offer_count < minimum THEN 'LOW' ELSE 'OK' END AS status
FROM ({_RUN_COUNTS})
"""

VOLUME_DROPS = f"""
SELECT run_at, board, offer_count, previous_count,
    100 * (previous_count - offer_count) / nullif(previous_count, 0) AS drop_pct,
    coalesce(drop_pct > drop_limit, false) AS warn
FROM (SELECT *, lag(offer_count) OVER (PARTITION BY board ORDER BY run_at) AS previous_count FROM ({_RUN_COUNTS}))
"""

GATE_DECISIONS = f"""
SELECT run_at, sum(offer_count)::BIGINT AS total_offers,
    coalesce(list(board || ': ' || offer_count || ' offers — below minimum threshold of ' || minimum ORDER BY place)
        FILTER (offer_count > 0 AND offer_count < minimum), []) AS warnings,
    coalesce(list(board || ': returned 0 offers (min expected: ' || minimum || ')' ORDER BY place)
        FILTER (offer_count = 0 AND minimum > 0), []) AS critical_failures,
    sum(offer_count) FILTER (board IN ('adzuna', 'france_travail')) = 0 AS halted
FROM ({_RUN_COUNTS})
GROUP BY run_at
"""
