"""DuckDB reference queries for :mod:`offerlake.plans.standardizing`."""

from offerlake.plans.cleaning_sql import CONTENT_ID, CONTRACT_CLASSES
from offerlake.plans.text_sql import (
    NOT_SPECIFIED,
    OFFER_COLUMNS,
    SPACE,
    parse_date,
    title_case,
    trim,
)


def _build_content_dedup_query(cleaned_query: str, usable: str, identity: str) -> str:
    return f"""
    SELECT record_id, {OFFER_COLUMNS} FROM (SELECT * REPLACE ({CONTENT_ID} AS id) FROM ({cleaned_query}))
    WHERE titre IS NOT NULL AND url IS NOT NULL AND {usable}
    QUALIFY row_number() OVER (PARTITION BY {identity} ORDER BY record_id) = 1
    """


def _nullify_placeholders(text: str) -> str:
    return f"nullif(nullif(nullif({text}, ''), 'nan'), {NOT_SPECIFIED})"


_FREE_TEXT = "COLUMNS(['titre', 'entreprise', 'salaire', 'experience', 'competences'])"
_POSTAL_CODE_DIGITS = r"regexp_replace(code_postal, '\D', '', 'g')"
_COMMON_COLUMNS = f"""record_id, id, board AS source, nullif(url, '') AS url,
    CASE length({_POSTAL_CODE_DIGITS}) WHEN 5 THEN {_POSTAL_CODE_DIGITS} WHEN 4 THEN '0' || {_POSTAL_CODE_DIGITS} END AS code_postal,
    strftime({parse_date("date_publication")}, '%Y-%m-%d') AS date_publication"""

CITY_WITHOUT_DEPARTMENT = trim(rf"regexp_replace({trim('ville')}, '^\d+{SPACE}*-', '')")

STANDARD_FRANCE_TRAVAIL = _build_content_dedup_query(
    f"""
    SELECT {_COMMON_COLUMNS}, nullif({trim(_FREE_TEXT)}, ''), nullif({trim("description")}, '') AS description,
        contrat_ft AS contrat, nullif({title_case(CITY_WITHOUT_DEPARTMENT)}, '') AS ville
    FROM bronze_offers JOIN ({CONTRACT_CLASSES}) USING (record_id)
    WHERE board = 'france_travail'
    """,
    usable="ville IS NOT NULL",
    identity="titre, entreprise, ville",
)

_LOCATION_SUFFIX_PATTERN = f"(?is),{SPACE}*(Germany|France|Switzerland|Europe|Remote).*"
_CITY_WITHOUT_SUFFIX = trim(
    f"regexp_replace({_nullify_placeholders(trim('ville'))}, '{_LOCATION_SUFFIX_PATTERN}', '')"
)
STANDARD_ARBEITNOW = _build_content_dedup_query(
    f"""
    SELECT {_COMMON_COLUMNS}, {_nullify_placeholders(trim(_FREE_TEXT))},
        trim(regexp_replace(regexp_replace(description, '<[^>]+>', '', 'g'), '{SPACE}+', ' ', 'g')) AS description,
        if({_nullify_placeholders(trim("contrat"))} IS NULL, NULL, contrat_an) AS contrat,
        if(length({_CITY_WITHOUT_SUFFIX}) >= 3, {title_case(_CITY_WITHOUT_SUFFIX)}, NULL) AS ville
    FROM bronze_offers JOIN ({CONTRACT_CLASSES}) USING (record_id)
    WHERE board = 'arbeitnow'
    """,
    usable="ville IS NOT NULL AND length(description) >= 50",
    identity="titre, entreprise, ville",
)

STANDARD_LINKEDIN = _build_content_dedup_query(
    f"""
    SELECT record_id, board AS source, {_nullify_placeholders("COLUMNS(* EXCLUDE (record_id, source, run_at, landed_at))")}
    FROM bronze_offers WHERE board = 'linkedin'
    """,
    usable="length(description) >= 30",
    identity="titre, url",
)

MERGED_OFFERS = f"""
SELECT record_id, board, coalesce(nullif(COLUMNS(* EXCLUDE (record_id, board, priority)), ''), {NOT_SPECIFIED})
FROM (
    SELECT record_id, board, {OFFER_COLUMNS}, competences_extraites,
        list_position(['france_travail', 'arbeitnow', 'jsearch', 'linkedin'], board) AS priority
    FROM bronze_offers WHERE priority > 0
    QUALIFY row_number() OVER (PARTITION BY coalesce(id, '') ORDER BY priority, record_id) = 1
)
"""

FIRST_PER_ID = f"""
SELECT record_id, board, {OFFER_COLUMNS}, count(*) OVER (PARTITION BY id) AS copies
FROM bronze_offers
QUALIFY record_id = min(record_id) OVER (PARTITION BY id)
"""

FIRST_PER_CONTENT = """
SELECT record_id, board, id, titre, entreprise, ville, url, copies, distinct_ids, boards
FROM bronze_offers JOIN (
    SELECT min(record_id) AS record_id, count(*) AS copies, count(DISTINCT id) AS distinct_ids,
        count(DISTINCT board) AS boards
    FROM bronze_offers GROUP BY titre, entreprise, ville
) USING (record_id)
"""
