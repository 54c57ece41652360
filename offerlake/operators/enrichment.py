"""Enrich offers with coordinates from a gazetteer and data skills extracted from the description."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.expressions import null_if
from offerlake.functions.locations import without_department
from offerlake.functions.terms import find_terms
from offerlake.functions.text import normalize_for_comparison, join_list
from offerlake.operators.keyed import Lookup, keep_first
from offerlake.schema import NOT_SPECIFIED

# Data skills to extract, in output order.
DATA_SKILLS = (
    "python",
    "r",
    "sql",
    "scala",
    "java",
    "julia",
    "spark",
    "hadoop",
    "kafka",
    "airflow",
    "dbt",
    "hive",
    "aws",
    "azure",
    "gcp",
    "google cloud",
    "databricks",
    "snowflake",
    "postgresql",
    "mysql",
    "mongodb",
    "redis",
    "elasticsearch",
    "machine learning",
    "deep learning",
    "nlp",
    "tensorflow",
    "pytorch",
    "scikit-learn",
    "keras",
    "huggingface",
    "llm",
    "power bi",
    "tableau",
    "looker",
    "qlik",
    "matplotlib",
    "seaborn",
    "etl",
    "pipeline",
    "docker",
    "kubernetes",
    "git",
    "api",
    "statistiques",
    "modélisation",
    "régression",
    "clustering",
)
COORDINATES = ("latitude", "longitude")


def with_data_skills(
    offers: DataFrame, skills: Sequence[str] = DATA_SKILLS
) -> DataFrame:
    """Set ``competences_extraites`` to the comma-separated skills found in the description."""
    return offers.withColumn(
        "competences_extraites", join_list(find_terms("description", skills))
    )


def build_place_lookup(gazetteer: DataFrame, country: str = "FR") -> DataFrame:
    """Return the most populous ``place`` with finite coordinates for each ``place_key`` in ``country``."""
    places = gazetteer.filter(F.col("country") == country)
    for name in COORDINATES:
        places = places.filter(F.abs(name) < float("inf"))
    place = F.struct(
        "place_id", *[F.round(name, 4).alias(name) for name in COORDINATES]
    )
    keyed = places.select(
        normalize_for_comparison("place_name").alias("place_key"),
        place.alias("place"),
        "population",
    )
    order_by = [
        F.isnull("population"),
        -F.col("population").cast("long"),
        "place.place_id",
    ]
    return keep_first(
        keyed.filter(F.col("place_key") != ""), ["place_key"], order_by
    ).drop("population")


def geocode(
    offers: DataFrame,
    gazetteer: DataFrame,
    row_key: str = "record_id",
    country: str = "FR",
) -> DataFrame:
    """Add the ``place_id``, ``latitude`` and ``longitude`` of each offer's city; null if it is unknown.

    The full name is tried first, so that 'Saint-Denis' matches. The fallback truncates it at the first
    parenthesis, hyphen or comma, which matches 'Lyon (69)'.
    """
    places = Lookup(build_place_lookup(gazetteer, country), ["place_key"])
    city = null_if("ville", NOT_SPECIFIED)
    candidate_names = {
        "_whole": without_department(city),
        "_start": F.regexp_extract(city, "^[^(,-]*", 0),
    }
    geocoded = offers
    for match_col, name in candidate_names.items():
        geocoded = places.attach(
            geocoded.withColumn("place_key", normalize_for_comparison(name)), [row_key]
        )
        geocoded = geocoded.withColumnRenamed("place", match_col)
    return geocoded.withColumn("place", F.coalesce(*candidate_names)).select(
        *offers.columns, "place.*"
    )
