"""DuckDB equivalents of the jobs in :mod:`offerlake.plans.recommending`.

Ranking uses a correlated subquery over all offers for each profile, which is readable but only suits small tables.
"""

from offerlake.plans.silver_sql import PASSING_RECORDS
from offerlake.plans.text_sql import SPACE, is_blank, entries, ratio, trim

USABLE_VECTOR = (
    "len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384"
)
COSINE = """coalesce(
    list_dot_product(p.embedding::DOUBLE[], o.embedding::DOUBLE[]) / nullif(
        sqrt(list_dot_product(p.embedding::DOUBLE[], p.embedding::DOUBLE[]))
        * sqrt(list_dot_product(o.embedding::DOUBLE[], o.embedding::DOUBLE[])), 0), 0)"""

_QUERY_PARTS = (
    f"list_concat([{trim('titre')}], {entries('competences')}, [{trim('experience')}])"
)
_PROFILES_WITH_STATUS = f"""
SELECT * REPLACE (coalesce(top_k, 10) AS top_k),
    CASE WHEN top_k NOT BETWEEN 1 AND 50 THEN 'bad_top_k'
         WHEN concat(profile_text, titre, competences) = '' THEN 'no_input' ELSE 'valid' END AS status,
    CASE WHEN status <> 'valid' THEN NULL WHEN NOT {is_blank("profile_text")} THEN {trim("profile_text")}
         ELSE coalesce(array_to_string(list_filter({_QUERY_PARTS}, lambda part: part <> ''), ' '), '') END AS query_text
FROM candidate_profiles
"""
_VALID_PROFILES = f"SELECT * FROM ({_PROFILES_WITH_STATUS}) WHERE status = 'valid'"
_EMBEDDED_PROFILES = f"SELECT * FROM ({_VALID_PROFILES}) WHERE {USABLE_VECTOR}"
_EMBEDDED_OFFERS = (
    f"SELECT * FROM offres_emploi JOIN offer_vectors USING (id) WHERE {USABLE_VECTOR}"
)
_RANK = "(row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, id))::INTEGER AS rank"

CHECKED_PROFILES = (
    f"SELECT profile_id, status, top_k, query_text FROM ({_PROFILES_WITH_STATUS})"
)

RULE_MATCHES = f"""
WITH wishes AS (
    SELECT profile_id, top_k, regexp_split_to_array(lower(coalesce(titre, '')), '{SPACE}+') AS words,
        {entries("lower(competences)")} AS skills, nullif({trim("contrat")}, '') AS contract,
        lower(nullif({trim("ville")}, '')) AS city
    FROM ({_VALID_PROFILES})
), offers AS MATERIALIZED (
    SELECT *, lower(description) AS body, lower(coalesce(competences_extraites, '')) AS listed
    FROM ({PASSING_RECORDS})
)
SELECT profile_id, (row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, record_id))::INTEGER AS rank,
    record_id, id, titre, entreprise, ville, contrat, salaire, url, score::INTEGER AS score
FROM wishes JOIN LATERAL (
    SELECT *, len(list_filter(words, lambda word: word <> '' AND contains(lower(titre), word)))
        + len(list_filter(skills, lambda skill: contains(listed, skill) OR contains(body, skill)))
        + if(contract = contrat, 2, 0) + if(contains(lower(ville), city), 2, 0) AS score
    FROM offers
) ON score > 0
QUALIFY rank <= top_k
"""

CLOSEST_OFFERS = f"""
SELECT profile_id, {_RANK}, m.*, p.competences AS claimed
FROM ({_EMBEDDED_PROFILES}) p JOIN LATERAL (SELECT * EXCLUDE (embedding), {COSINE} AS score FROM ({_EMBEDDED_OFFERS}) o) m ON true
QUALIFY rank <= top_k
"""

SEMANTIC_MATCHES = f"""
SELECT profile_id, rank, id, titre, entreprise, ville, contrat, salaire, source, round(score, 4) AS score
FROM ({CLOSEST_OFFERS})
"""

MATCHES_ABOVE_THRESHOLD = f"""
SELECT profile_id, {_RANK}, id, score, count(*) OVER (PARTITION BY profile_id) AS qualifying
FROM ({_EMBEDDED_PROFILES}) p JOIN LATERAL (SELECT id, {COSINE} AS score FROM ({_EMBEDDED_OFFERS}) o) ON score >= 0.4
QUALIFY rank <= 10
"""

_SKILLS = f"list_distinct({entries('lower(competences)')}) AS skills"
HYBRID_MATCHES = f"""
SELECT profile_id, {_RANK}, id, cosine, overlap, score
FROM (SELECT *, {_SKILLS} FROM ({_EMBEDDED_PROFILES})) p JOIN LATERAL (
    SELECT *, 0.7 * cosine + 0.3 * overlap AS score FROM (
        SELECT id, {COSINE} AS cosine,
            coalesce(len(list_intersect(p.skills, o.skills)) / nullif(len(p.skills), 0), 0) AS overlap
        FROM (SELECT *, {_SKILLS} FROM ({_EMBEDDED_OFFERS})) o
    )
) ON true
QUALIFY rank <= top_k
"""

MATCH_REASONS = f"""
SELECT profile_id, rank, id, if(specific = [], ['Correspondance globale au profil'], specific) AS reasons
FROM (
    SELECT *, list_concat(
        if(shared = [], [], ['Compétences communes : ' || array_to_string(shared[:3], ', ')]),
        if(score >= 0.55, ['Forte similarité sémantique'], [])) AS specific
    FROM (
        SELECT *, list_filter({entries("competences")},
            lambda skill: list_contains({entries("lower(claimed)")}, lower(skill))) AS shared
        FROM ({CLOSEST_OFFERS})
    )
)
"""

_TERMS = r"unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term"
TEXT_MATCHES = f"""
WITH offer_terms AS (
    SELECT id, {_TERMS} FROM (SELECT id, concat_ws(' ', titre, competences, description) AS text FROM offres_emploi)
), profile_terms AS (
    SELECT profile_id, top_k, {_TERMS} FROM (SELECT *, query_text AS text FROM ({_VALID_PROFILES}))
), rarity AS (
    SELECT term, 1 + ln((1 + (SELECT count(*) FROM offres_emploi)) / (1 + count(DISTINCT id))) AS idf
    FROM offer_terms GROUP BY term
), o AS (
    SELECT id, term, sum(idf) / sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY id)) AS weight
    FROM offer_terms JOIN rarity USING (term) GROUP BY id, term
), p AS (
    SELECT profile_id, top_k, term, sum(idf) / sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY profile_id)) AS weight
    FROM profile_terms JOIN rarity USING (term) GROUP BY profile_id, top_k, term
)
SELECT profile_id, (row_number() OVER (PARTITION BY profile_id ORDER BY round(score, 9) DESC, id))::INTEGER AS rank,
    id, score
FROM (SELECT profile_id, top_k, id, sum(o.weight * p.weight) AS score FROM o JOIN p USING (term) GROUP BY ALL)
QUALIFY rank <= top_k
"""


def _build_evaluation_query(
    profiles: str, matches: str, offers: str, join_key: str, precision_text: str
) -> str:
    def is_relevant(text: str) -> str:
        return f"len(list_filter(keywords, lambda word: word <> '' AND contains({text}, word))) > 0"

    return f"""
    WITH matches AS ({matches}), offers AS MATERIALIZED (
        SELECT {join_key}, lower(concat(titre, ' ', description)) AS text, lower({precision_text}) AS longer_text
        FROM ({offers})
    ), counted AS (
        SELECT profile_id, keywords, count(rank)::INTEGER AS results,
            count(*) FILTER (rank <= 5 AND {is_relevant("longer_text")}) / 5 AS precision_at_5,
            (count(*) FILTER (rank <= 5 AND {is_relevant("text")}))::INTEGER AS found
        FROM (
            SELECT profile_id, list_append({entries("lower(competences)")}, lower({trim("titre")})) AS keywords
            FROM ({profiles})
        ) LEFT JOIN matches USING (profile_id) LEFT JOIN offers USING ({join_key})
        GROUP BY profile_id, keywords
    )
    SELECT *, coalesce({ratio("found", "relevant", 2)}, 0) AS recall_at_5
    FROM (SELECT * EXCLUDE (keywords), (SELECT count(*) FROM offers WHERE {is_relevant("text")}) AS relevant FROM counted)
    """


RULE_MATCH_QUALITY = _build_evaluation_query(
    _VALID_PROFILES,
    RULE_MATCHES,
    PASSING_RECORDS,
    "record_id",
    "concat(titre, ' ', description, ' ', competences_extraites)",
)
SEMANTIC_MATCH_QUALITY = _build_evaluation_query(
    _EMBEDDED_PROFILES,
    SEMANTIC_MATCHES,
    "FROM offres_emploi",
    "id",
    "concat(titre, ' ', description)",
)
