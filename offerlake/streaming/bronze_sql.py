"""DuckDB reference queries for the output tables of :mod:`offerlake.streaming.bronze`."""

from offerlake.plans.bronze_sql import EXPECTED_BOARDS
from offerlake.plans.silver_sql import SILVER_OFFERS

DERIVED_SILVER = f"""
SELECT record_id, id, titre, contrat_normalized, salaire_min, salaire_max, ville_clean, code_postal_clean, region,
    skills_detected, _source, _processed_at
FROM ({SILVER_OFFERS})
"""

LANDED_COUNTS = f"""
SELECT run_at, board, count(*) AS offer_count, count(*) FILTER (landed_at > run_at + INTERVAL 24 HOUR) AS late_count,
    if(count(*) < any_value(minimum), 'LOW', 'OK') AS status
FROM bronze_offers LEFT JOIN ({EXPECTED_BOARDS}) USING (board)
GROUP BY run_at, board
"""

OFFER_OCCURRENCES = """
SELECT id, min(record_id) AS first_record_id, first(titre ORDER BY record_id) AS titre, min(run_at) AS first_seen,
    max(run_at) AS last_seen, count(*) AS sightings
FROM bronze_offers
WHERE id IS NOT NULL
GROUP BY id
"""
