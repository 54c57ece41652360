"""DuckDB reference queries for the output tables of :mod:`offerlake.streaming.offers`."""

from offerlake.plans.recommending_sql import CLOSEST_OFFERS

CURRENT_RECOMMENDATIONS = f"SELECT profile_id, rank, id, score FROM ({CLOSEST_OFFERS})"
