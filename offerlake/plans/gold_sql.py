"""DuckDB queries that reproduce the results of :mod:`offerlake.plans.gold`."""

from offerlake.plans.silver_sql import PASSING_RECORDS, SILVER_OFFERS
from offerlake.plans.text_sql import ratio, utc_date

DAILY_VOLUME = f"""
WITH offers AS (SELECT {utc_date("run_at")} AS date, board AS _source FROM ({PASSING_RECORDS}))
SELECT date, _source, (SELECT count(*) FROM offers o WHERE o.date = g.date AND o._source = g._source) AS job_count
FROM (SELECT date, unnest((SELECT list(DISTINCT _source) FROM offers)) AS _source FROM offers GROUP BY date) g
"""

SALARY_BENCHMARKS = f"""
SELECT contrat_normalized, _source, region, avg(salaire_min) AS avg_salary, count(id) AS offer_count
FROM ({SILVER_OFFERS})
WHERE salaire_min IS NOT NULL AND contrat_normalized IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
"""

SKILL_DEMAND = f"""
SELECT skill, count(*) AS count, (row_number() OVER (ORDER BY count(*) DESC, skill))::INTEGER AS rank
FROM (SELECT unnest(skills_detected) AS skill FROM ({SILVER_OFFERS}))
GROUP BY skill
QUALIFY rank <= 20
"""

REGIONAL_DISTRIBUTION = f"""
SELECT region, count(*) AS job_count, (row_number() OVER (ORDER BY count(*) DESC, region))::INTEGER AS rank
FROM ({SILVER_OFFERS})
WHERE region IS NOT NULL
GROUP BY region
"""

MARKET_HEALTH = f"""
WITH silver AS (SELECT * EXCLUDE (record_id) FROM ({SILVER_OFFERS})),
cells AS (SELECT unnest([*COLUMNS(*)]) AS cell FROM (SELECT COLUMNS(*)::VARCHAR FROM silver)),
present AS (SELECT count(*) FROM cells WHERE cell NOT IN ('', 'N/A', 'nan'))
SELECT count(*) AS total_offers, {ratio("FROM present", "24 * count(*)", 3)} AS data_completeness,
    {ratio("sum(length(description))", "count(*)", 1)} AS avg_desc_length,
    count(DISTINCT _source) AS sources_active, max(_processed_at) AS last_updated
FROM silver
"""

PUBLISHED_TABLES = f"""
SELECT table_name, (SELECT {utc_date("max(run_at)")} FROM bronze_offers) AS run_date, row_count,
    coalesce(total, 0)::BIGINT AS measure_total
FROM (
    SELECT 'gold_daily_volume', count(*), sum(job_count) FROM ({DAILY_VOLUME})
    UNION ALL SELECT 'gold_salary_benchmarks', count(*), sum(offer_count) FROM ({SALARY_BENCHMARKS})
    UNION ALL SELECT 'gold_skill_demand', count(*), sum(count) FROM ({SKILL_DEMAND})
    UNION ALL SELECT 'gold_regional_distribution', count(*), sum(job_count) FROM ({REGIONAL_DISTRIBUTION})
    UNION ALL SELECT 'gold_market_health', count(*), sum(total_offers) FROM ({MARKET_HEALTH})
) AS published (table_name, row_count, total)
"""

WEEKLY_SKILL_DEMAND = f"""
WITH firsts AS (
    SELECT date_trunc('week', {utc_date("_processed_at")})::DATE AS week_start, skills_detected
    FROM ({SILVER_OFFERS}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id) = 1
), weeks AS (
    SELECT week_start, count(*) AS total FROM firsts GROUP BY ALL
), counts AS (
    SELECT week_start, skill, count(*) AS offers
    FROM (SELECT week_start, unnest(skills_detected) AS skill FROM firsts) GROUP BY ALL
)
SELECT c.week_start, c.skill, c.offers, c.offers / w.total AS share,
    if(c.week_start - 7 IN (SELECT week_start FROM weeks), c.offers - coalesce(p.offers, 0), NULL) AS offers_change
FROM counts c
JOIN weeks w USING (week_start)
LEFT JOIN counts p ON p.skill = c.skill AND p.week_start = c.week_start - 7
"""
