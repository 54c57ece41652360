"""DuckDB reference queries for :mod:`offerlake.plans.warehouse`."""

from offerlake.plans.silver_sql import SILVER_OFFERS
from offerlake.plans.text_sql import (
    NOT_SPECIFIED,
    is_blank,
    parse_date,
    title_case,
    trim,
    utc_date,
)

_KEYED_OFFERS = rf"""
SELECT *, strftime(day, '%Y%m%d') AS id_date, left(left(city, 180) || '_' || left(code, 80), 240) AS id_ville,
    left(upper(replace(regexp_replace(contract, '[^\p{{L}}\p{{N}}_\s\v\x{{85}}\p{{Z}}-]', '', 'g'), ' ', '_')), 140)
        AS id_contrat,
    left(upper(replace(origin, ' ', '_')), 140) AS id_source,
    row_number() OVER (ORDER BY created_at NULLS LAST, id) AS seniority
FROM (
    SELECT *, coalesce({parse_date("date_publication")}, DATE '1900-01-01') AS day,
        if({is_blank("ville")}, 'Inconnu', {title_case(trim("ville"))}) AS city,
        if(lower({trim("code_postal")}) NOT IN ('', 'non précisé', 'n/a', 'na', 'unknown'),
            {trim("code_postal")}, '00000') AS code,
        if({is_blank("contrat")}, {NOT_SPECIFIED}, {trim("contrat")}) AS contract,
        coalesce({trim("source")}, 'Inconnu') AS origin
    FROM offres_emploi
)
"""

OFFER_FACTS = f"""
SELECT id AS id_offre, id_date, id_ville, id_contrat, id_source, titre, entreprise, salaire, competences, description
FROM ({_KEYED_OFFERS})
"""

DATE_DIMENSION = f"""
SELECT strftime(day, '%Y%m%d') AS id_date, day AS date_val, day(day)::INTEGER AS jour, month(day)::INTEGER AS mois,
    year(day)::INTEGER AS annee, quarter(day)::INTEGER AS trimestre, week(day)::INTEGER AS semaine,
    dayname(day) AS jour_semaine
FROM (SELECT day FROM ({_KEYED_OFFERS}) UNION SELECT DATE '1900-01-01')
"""

LABEL_DIMENSIONS = f"""
WITH keyed AS ({_KEYED_OFFERS}), labels (dimension, member_key, label, seniority) AS (
    SELECT 'contrat', id_contrat, contract, seniority FROM keyed
    UNION ALL SELECT 'source', id_source, origin, seniority FROM keyed
    UNION ALL VALUES ('contrat', 'UNK_CONTRAT', {NOT_SPECIFIED}, NULL), ('source', 'UNK_SOURCE', 'Inconnu', NULL)
)
SELECT dimension, member_key, first(label ORDER BY seniority NULLS LAST) AS label FROM labels GROUP BY ALL
"""

UPSERTED_CITIES = f"""
WITH incoming (id_ville, city, code) AS (
    SELECT id_ville, arg_min(city, seniority), arg_min(code, seniority) FROM ({_KEYED_OFFERS}) GROUP BY id_ville
    UNION ALL VALUES ('UNK_VILLE', 'Inconnu', '00000')
)
SELECT coalesce(i.id_ville, d.id_ville) AS id_ville, coalesce(city, d.ville) AS ville,
    coalesce(code, d.code_postal) AS code_postal,
    CASE WHEN i.id_ville IS NULL THEN 'kept' WHEN d.id_ville IS NULL THEN 'inserted'
         WHEN city = d.ville AND code = d.code_postal THEN 'unchanged' ELSE 'updated' END AS action
FROM incoming i FULL JOIN dim_ville d ON i.id_ville = d.id_ville
"""

STAR_AUDIT = f"""
SELECT 'rows' AS measure, 'dim_date' AS subject, count(*) AS n FROM ({DATE_DIMENSION})
UNION ALL SELECT 'rows', 'dim_ville', count(*) FROM ({UPSERTED_CITIES})
UNION ALL SELECT 'rows', 'dim_' || dimension, count(*) FROM ({LABEL_DIMENSIONS}) GROUP BY dimension
UNION ALL SELECT 'rows', 'fact_offres', count(*) FROM offres_emploi
UNION ALL SELECT 'repeated_keys', unnest(['dim_date', 'dim_ville', 'dim_contrat', 'dim_source', 'fact_offres']), 0
UNION ALL SELECT 'null_keys', unnest(['id_date', 'id_ville', 'id_contrat', 'id_source']), 0
UNION ALL SELECT 'orphans', unnest(['id_date', 'id_ville', 'id_contrat', 'id_source']), 0
UNION ALL SELECT 'orphans_before_upsert', 'id_ville', count(*) FROM ({OFFER_FACTS}) ANTI JOIN dim_ville USING (id_ville)
"""

MONTHLY_REPORT = f"""
WITH labels AS ({LABEL_DIMENSIONS}), facts AS (
    SELECT *, year(day)::INTEGER AS annee, month(day)::INTEGER AS mois,
        count(*) OVER (PARTITION BY year(day), month(day), id_contrat, id_source, city) AS in_city
    FROM ({_KEYED_OFFERS})
)
SELECT annee, mois, id_contrat, id_source, c.label AS type_contrat, s.label AS nom_source, count(*) AS offers,
    count(DISTINCT entreprise) AS employers, first(city ORDER BY in_city DESC, city) AS top_city
FROM facts
JOIN labels c ON c.dimension = 'contrat' AND c.member_key = id_contrat
JOIN labels s ON s.dimension = 'source' AND s.member_key = id_source
GROUP BY ALL
"""

MART_FACTS = f"""
SELECT record_id, titre, entreprise, salaire_min, salaire_max, skills_detected, source,
    contrat_normalized AS type_contrat, ville_clean AS ville,
    (SELECT {utc_date("max(run_at)")} FROM bronze_offers) AS date
FROM ({SILVER_OFFERS})
"""
