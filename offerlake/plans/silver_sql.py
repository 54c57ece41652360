"""DuckDB reference queries for :mod:`offerlake.plans.silver`."""

from offerlake.plans.cleaning_sql import (
    ANNUAL_SALARIES,
    CLEAN_LOCATIONS,
    CONTRACT_CLASSES,
    DETECTED_SKILLS,
)
from offerlake.plans.text_sql import OFFER_COLUMNS, is_blank, ratio

_OUTCOME = f"""CASE
    WHEN {is_blank("titre")} OR {is_blank("ville")} OR {is_blank("url")} OR {is_blank("description")} THEN 'missing'
    WHEN length(description) < 50 THEN 'short'
    WHEN length(titre) NOT BETWEEN 10 AND 200 THEN 'title' ELSE 'kept' END"""

PASSING_RECORDS = f"SELECT * FROM bronze_offers WHERE {_OUTCOME} = 'kept'"

SILVER_OFFERS = f"""
SELECT record_id, {OFFER_COLUMNS}, competences_extraites, scraped_at, contrat_normalized, salaire_min, salaire_max,
    ville_clean, code_postal_clean, region, skills_detected, board AS _source, run_at AS _processed_at
FROM ({PASSING_RECORDS})
JOIN ({CONTRACT_CLASSES}) USING (record_id)
JOIN ({ANNUAL_SALARIES}) USING (record_id)
JOIN ({CLEAN_LOCATIONS}) USING (record_id)
JOIN ({DETECTED_SKILLS}) USING (record_id)
"""

PASS_RATES = f"""
SELECT board, count(*) AS rows_in, count(*) FILTER (outcome = 'missing') AS missing_required,
    count(*) FILTER (outcome = 'short') AS short_description, count(*) FILTER (outcome = 'title') AS bad_title_length,
    count(*) FILTER (outcome = 'kept') AS rows_kept, {ratio("100 * rows_kept", "rows_in", 1)} AS pass_pct
FROM (SELECT board, {_OUTCOME} AS outcome FROM bronze_offers)
GROUP BY board
"""
