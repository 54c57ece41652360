"""DuckDB queries that reproduce the results of :mod:`offerlake.plans.cleaning`."""

from offerlake.plans.text_sql import (
    SPACE,
    mark_word_boundaries,
    parse_date,
    title_case,
    trim,
    utc_date,
)

CONTRACT_CLASSES = f"""
SELECT record_id,
    CASE WHEN regexp_matches(low, 'cdi|durée indéterminée|permanent|unbefristet') THEN 'CDI'
         WHEN regexp_matches(low, 'cdd|alternance|durée déterminée|apprentissage|temporary|befristet') THEN 'CDD'
         WHEN regexp_matches(low, 'stage|internship|praktikum') THEN 'STAGE'
         WHEN regexp_matches(low, 'freelance|contractor|indépendant|freiberufler') THEN 'FREELANCE'
         WHEN regexp_matches(low, 'mission|intérim|interim|zeitarbeit') THEN 'INTERIM'
         WHEN contains(low, 'remote') THEN 'REMOTE' END AS contrat_normalized,
    CASE WHEN regexp_matches(low, 'cdi|durée indéterminée') THEN 'CDI'
         WHEN regexp_matches(low, 'cdd|alternance|durée déterminée|apprentissage') THEN 'CDD'
         WHEN regexp_matches(low, 'stage|internship') THEN 'STAGE'
         WHEN regexp_matches(low, 'freelance|contractor|indépendant') THEN 'FREELANCE'
         WHEN regexp_matches(low, 'mission|intérim|temporary') THEN 'INTERIM'
         WHEN length(label) < 20 THEN upper(label) WHEN label IS NOT NULL THEN 'AUTRE' END AS contrat_ft,
    CASE WHEN regexp_matches(low, 'cdi|permanent|unbefristet') THEN 'CDI'
         WHEN regexp_matches(low, 'cdd|alternance|temporary|befristet') THEN 'CDD'
         WHEN regexp_matches(low, 'stage|internship|praktikum') THEN 'STAGE'
         WHEN regexp_matches(low, 'freelance|contractor|freiberufler') THEN 'FREELANCE'
         WHEN regexp_matches(low, 'mission|interim|zeitarbeit') THEN 'INTERIM'
         WHEN length(label) < 30 THEN upper(label) WHEN label IS NOT NULL THEN 'AUTRE' END AS contrat_an
FROM (SELECT record_id, nullif({trim("contrat")}, '') AS label, lower(label) AS low FROM bronze_offers)
"""

_AMOUNT = r"(\d+(?:[.,]\d+)?)"
_TO = f"{SPACE}*(?:-|–|à|to){SPACE}*"
_THOUSANDS_PATTERN = f"{_AMOUNT}{SPACE}*k€?(?:{_TO}{_AMOUNT}{SPACE}*k)?"
_PLAIN_AMOUNT_PATTERN = (
    rf"(\d{{5,6}})(?:\.\d+)?(?:{SPACE}*(?:€|euros?|eur)?{_TO}(\d{{5,6}}))?"
)
_MONTHLY_PATTERN = f"{_AMOUNT}{SPACE}*(?:€|euros?){SPACE}*(?:/|par){SPACE}*mois"


def _extract_amount(pattern: str, group: int = 1) -> str:
    return f"try_cast(replace(regexp_extract(lower(salaire), '{pattern}', {group}), ',', '.') AS DOUBLE)"


ANNUAL_SALARIES = f"""
SELECT record_id, coalesce(k_from * 1000, plain_from, monthly * 12, lone * if(lone < 100, 100, 1) * periods)
        AS salaire_min,
    coalesce(if(k_from IS NULL, plain_to, k_to * 1000), salaire_min) AS salaire_max
FROM (
    SELECT record_id, {_extract_amount(_THOUSANDS_PATTERN)} AS k_from, {_extract_amount(_THOUSANDS_PATTERN, 2)} AS k_to,
        {_extract_amount(_PLAIN_AMOUNT_PATTERN)} AS plain_from, {_extract_amount(_PLAIN_AMOUNT_PATTERN, 2)} AS plain_to, {_extract_amount(_MONTHLY_PATTERN)} AS monthly,
        {_extract_amount(r"(\d+[.,]?\d*)")} AS lone,
        if(regexp_matches(lower(salaire), 'mois|mensuel|monthly|per month|pm'), 12, 1) AS periods
    FROM bronze_offers
)
"""

CLEAN_LOCATIONS = rf"""
WITH cut AS (
    SELECT record_id, regexp_replace(code_postal, '\D', '', 'g') AS digits,
        regexp_replace(regexp_replace(regexp_replace({trim("ville")},
            '(?i),?{SPACE}*France{SPACE}*$', ''), '(?i),?{SPACE}*Germany{SPACE}*$', ''),
            '(?i),?{SPACE}*Switzerland{SPACE}*$', '') AS rest
    FROM bronze_offers
), named AS (
    SELECT record_id, if(length(digits) = 5, digits, NULL) AS code,
        CASE WHEN rest ILIKE '%paris%' THEN 'paris' WHEN rest ILIKE '%lyon%' THEN 'lyon'
             WHEN rest ILIKE '%marseille%' THEN 'marseille'
             ELSE trim(regexp_replace(rest, '{SPACE}+', ' ', 'g')) END AS city
    FROM cut
)
SELECT record_id, if(length(city) >= 2, {title_case("city")}, NULL) AS ville_clean, code AS code_postal_clean,
    CASE WHEN code[:2] IN ('75', '92', '93', '94') THEN 'Île-de-France' WHEN code[:2] IN ('06', '13') THEN 'PACA'
         WHEN code[:2] = '69' THEN 'Auvergne-Rhône-Alpes' WHEN code[:2] IN ('31', '34') THEN 'Occitanie'
         WHEN code[:2] = '33' THEN 'Nouvelle-Aquitaine' WHEN code[:2] = '59' THEN 'Hauts-de-France'
         WHEN code[:2] = '44' THEN 'Pays de la Loire' END AS region
FROM named
"""

SKILL_VOCABULARY = f"""
SELECT (row_number() OVER (ORDER BY list_order, term_id))::INTEGER AS position, term, term_list
FROM (
    SELECT * FROM (
        SELECT term_id, term_list, {trim("term")} AS term,
            list_position(['hard_skills', 'soft_skills', 'builtin'], term_list) AS list_order
        FROM skill_terms
    )
    WHERE term <> '' AND list_order > 0
    QUALIFY row_number() OVER (PARTITION BY lower(term) ORDER BY list_order, term_id) = 1
)
"""

DETECTED_SKILLS = f"""
WITH terms AS (
    SELECT position, term, {mark_word_boundaries("term")} AS sought FROM ({SKILL_VOCABULARY}) WHERE term_list <> 'builtin'
), texts AS (
    SELECT record_id, {mark_word_boundaries("description")} AS searched FROM bronze_offers
)
SELECT record_id, coalesce(list(term ORDER BY position) FILTER (WHERE term IS NOT NULL), []) AS skills_detected
FROM texts LEFT JOIN terms ON contains(searched, sought)
GROUP BY record_id
"""

PUBLICATION_DATES = f"""
SELECT record_id, {parse_date("date_publication")} AS published_on,
    ({utc_date("run_at")} - published_on)::INTEGER AS age_days
FROM bronze_offers
"""

CONTENT_ID = """md5(coalesce(titre, 'None') || coalesce(entreprise, 'None') || coalesce(ville, 'None')
    || coalesce(source, 'None'))"""

OFFER_IDS = f"""
SELECT record_id, {CONTENT_ID} AS content_id, if(id <> '', id, content_id) AS offer_id,
    CASE WHEN id = content_id THEN 'content' WHEN id <> '' THEN 'supplied' ELSE 'filled' END AS id_origin
FROM bronze_offers
"""
