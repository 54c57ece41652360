"""DuckDB reference queries for :mod:`offerlake.plans.vectors`."""

from offerlake.plans.recommending_sql import COSINE, USABLE_VECTOR

SIMILARITY_STATS = f"""
SELECT profile_id, vector_count, 384 AS dimensions, mean_score, best[1] AS max_score, best[2] AS second_score,
    best[3] AS third_score
FROM (FROM candidate_profiles WHERE {USABLE_VECTOR}) p JOIN LATERAL (
    SELECT count(*) AS vector_count, avg(score) AS mean_score, max(score, 3) AS best
    FROM (SELECT {COSINE} AS score FROM (FROM offer_vectors WHERE {USABLE_VECTOR}) o)
) ON true
"""
