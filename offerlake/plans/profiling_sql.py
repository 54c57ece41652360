"""DuckDB equivalents of the jobs in :mod:`offerlake.plans.profiling`."""

from offerlake.plans.silver_sql import PASSING_RECORDS
from offerlake.plans.standardizing_sql import CITY_WITHOUT_DEPARTMENT
from offerlake.plans.text_sql import (
    NOT_SPECIFIED,
    OFFER_COLUMNS,
    entries,
    mark_word_boundaries,
    ratio,
    trim,
)

# Data skills in output order, defined independently of the implementation these queries validate.
DATA_SKILLS = (
    "python, r, sql, scala, java, julia, spark, hadoop, kafka, airflow, dbt, hive, aws, azure, gcp, google cloud,"
    " databricks, snowflake, postgresql, mysql, mongodb, redis, elasticsearch, machine learning, deep learning, nlp,"
    " tensorflow, pytorch, scikit-learn, keras, huggingface, llm, power bi, tableau, looker, qlik, matplotlib,"
    " seaborn, etl, pipeline, docker, kubernetes, git, api, statistiques, modélisation, régression, clustering"
).split(", ")

OFFER_COORDINATES = f"""
WITH places AS (
    SELECT lower({trim("place_name")}) AS name, place_id,
        round(latitude::VARCHAR::DECIMAL(30, 20), 4)::DOUBLE AS latitude,
        round(longitude::VARCHAR::DECIMAL(30, 20), 4)::DOUBLE AS longitude
    FROM gazetteer g
    WHERE country = 'FR' AND isfinite(g.latitude) AND isfinite(g.longitude) AND name <> ''
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY population DESC NULLS LAST, place_id) = 1
), names AS (
    SELECT record_id, lower({CITY_WITHOUT_DEPARTMENT}) AS whole,
        lower({trim("regexp_split_to_array(ville, '[(,-]')[1]")}) AS start
    FROM (SELECT record_id, nullif(ville, {NOT_SPECIFIED}) AS ville FROM bronze_offers)
)
SELECT record_id, coalesce(a.place_id, b.place_id) AS place_id, coalesce(a.latitude, b.latitude) AS latitude,
    coalesce(a.longitude, b.longitude) AS longitude
FROM names LEFT JOIN places a ON a.name = whole LEFT JOIN places b ON b.name = start
"""

ENRICHED_OFFERS = f"""
SELECT record_id, {OFFER_COLUMNS},
    coalesce(array_to_string(
        list_filter({DATA_SKILLS}, lambda skill: contains(searched, {mark_word_boundaries("skill")})), ', '
    ), '') AS competences_extraites,
    latitude, longitude
FROM (SELECT *, {mark_word_boundaries("description")} AS searched FROM bronze_offers WHERE board = 'france_travail')
JOIN ({OFFER_COORDINATES}) USING (record_id)
"""

MISSING_VALUES = f"""
SELECT field, count(*) - count(*) FILTER (value NOT IN ('', {NOT_SPECIFIED})) AS missing,
    count(*) - missing AS present, {ratio("100 * missing", "count(*)", 1)} AS missing_pct,
    {ratio("100 * present", "count(*)", 1)} AS present_pct, missing_pct >= 30 AS warn
FROM (SELECT COLUMNS(*)::VARCHAR FROM ({ENRICHED_OFFERS})) UNPIVOT INCLUDE NULLS (
    value FOR field IN (titre, entreprise, ville, contrat, salaire, competences_extraites, latitude, longitude)
)
GROUP BY field
"""

TOP_VALUES = f"""
WITH enriched AS ({ENRICHED_OFFERS}), silver AS ({PASSING_RECORDS}), mentioned (facet, value, total, shown) AS (
    SELECT 'contrat', contrat, count(*) OVER (), 5 FROM enriched
    UNION ALL SELECT 'ville', ville, count(*) OVER (), 10 FROM enriched
    UNION ALL SELECT 'skill', unnest({entries("competences_extraites")}), count(*) OVER (), 10 FROM enriched
    UNION ALL SELECT 'source', source, count(*) OVER (), 8 FROM silver
), counts AS (
    SELECT *, count(*) AS offers FROM mentioned WHERE value <> '' GROUP BY ALL
)
SELECT facet, (row_number() OVER (PARTITION BY facet ORDER BY offers DESC, value))::INTEGER AS rank, value, offers,
    {ratio("100 * offers", "total", 1)} AS pct, count(*) OVER (PARTITION BY facet) AS distinct_values,
    (sum(offers) OVER (PARTITION BY facet))::BIGINT AS mentions
FROM counts
QUALIFY rank <= shown
"""

REQUIRED_NULLS = f"""
SELECT board, field, count(*) AS total, count(*) - count(value) AS null_count,
    count(*) FILTER ({trim("value")} = '') AS blank_count
FROM bronze_offers UNPIVOT INCLUDE NULLS (value FOR field IN (titre, entreprise, ville, url, description, source))
GROUP BY board, field
"""
