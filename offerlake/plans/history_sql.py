"""DuckDB equivalent of :mod:`offerlake.plans.history` that fully recomputes each snapshot."""

from offerlake.plans.silver_sql import SILVER_OFFERS
from offerlake.plans.text_sql import ratio, utc_date

SNAPSHOT_METRICS = f"""
WITH silver AS MATERIALIZED ({SILVER_OFFERS}),
landings AS (SELECT record_id, {utc_date("landed_at")} AS landed FROM bronze_offers),
editions AS (SELECT DISTINCT landed AS as_of FROM landings),
filled AS (
    SELECT record_id::BIGINT AS record_id, count(*) FILTER (cell NOT IN ('', 'N/A', 'nan')) - 1 AS present
    FROM (SELECT record_id, unnest([*COLUMNS(*)]) AS cell FROM (SELECT COLUMNS(*)::VARCHAR FROM silver)) GROUP BY 1
),
known AS (
    SELECT *, {utc_date("_processed_at")} AS date
    FROM silver JOIN filled USING (record_id) JOIN landings USING (record_id) JOIN editions ON landed <= as_of
),
grid AS (
    FROM (SELECT DISTINCT as_of, date FROM known) JOIN (SELECT DISTINCT as_of, _source FROM known) USING (as_of)
    LEFT JOIN (SELECT as_of, date, _source, count(*) AS n FROM known GROUP BY ALL) USING (as_of, date, _source)
),
salaries AS (
    SELECT as_of, concat_ws('|', contrat_normalized, _source, region) AS subject, avg(salaire_min) AS avg_salary,
        count(id)::DOUBLE AS offer_count
    FROM known WHERE salaire_min IS NOT NULL AND contrat_normalized IS NOT NULL AND region IS NOT NULL GROUP BY ALL
),
skills AS (
    SELECT as_of, skill, count(*) AS n FROM (SELECT as_of, unnest(skills_detected) AS skill FROM known)
    GROUP BY as_of, skill QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, skill) <= 20
),
health AS (
    SELECT as_of, count(record_id)::DOUBLE AS total_offers, count(DISTINCT _source)::DOUBLE AS sources_active,
        {ratio("sum(present)", "24 * count(*)", 3)} AS data_completeness,
        {ratio("sum(length(description))", "count(*)", 1)} AS avg_desc_length
    FROM editions LEFT JOIN known USING (as_of) GROUP BY as_of
)
SELECT as_of, 'daily_volume' AS measure, concat_ws('|', date, _source) AS subject, coalesce(n, 0)::DOUBLE AS value
FROM grid
UNION ALL SELECT as_of, measure, subject, value FROM salaries UNPIVOT (value FOR measure IN (avg_salary, offer_count))
UNION ALL SELECT as_of, 'skill_demand', skill, n FROM skills
UNION ALL SELECT as_of, 'regional_distribution', region, count(*) FROM known WHERE region IS NOT NULL GROUP BY ALL
UNION ALL SELECT as_of, measure, '', value FROM health
    UNPIVOT INCLUDE NULLS (value FOR measure IN (total_offers, data_completeness, avg_desc_length, sources_active))
"""
