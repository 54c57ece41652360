"""Skill demand metrics: weekly trends and comparison with candidate supply."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.dates import utc_week_start
from offerlake.operators.dictionary import (
    Vocabulary,
    build_term_table,
    with_matched_terms,
)
from offerlake.operators.keyed import keep_first
from offerlake.runtime import checkpoint

# Every document is also counted under this sentinel key, which matches no skill. A single aggregation then
# produces both the per-skill counts and their denominators.
_ALL_SKILLS = ""


def _explode_skill_mentions(
    df: DataFrame, group_col: Column, skills: Vocabulary
) -> DataFrame:
    matched = with_matched_terms(df, "skills", "description", skills)
    return matched.select(
        group_col, F.explode(F.array_append("skills", _ALL_SKILLS)).alias("skill")
    )


def weekly_demand(offers: DataFrame, skills: Vocabulary) -> DataFrame:
    """Return the count, share and week-over-week change of new offers for each week and skill.

    An offer counts as new in the week of the first record with its ID. Offers are deduplicated before
    their descriptions are searched.
    """
    offers_with_id = offers.dropna(subset=["id"]).select(
        "id", "record_id", "run_at", "description"
    )
    new_offers = keep_first(offers_with_id, ["id"], ["record_id"])
    mentions = _explode_skill_mentions(
        new_offers, utc_week_start("run_at").alias("week_start"), skills
    )
    counts = mentions.groupBy("week_start", "skill").agg(F.count("*").alias("offers"))

    skill_window = Window.partitionBy("skill").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(skill_window)) == 7
    )
    counts = counts.withColumn(
        "before", F.when(is_consecutive_week, F.lag("offers").over(skill_window))
    )

    def weekly_total(column: str) -> Column:
        return F.max(F.when(F.col("skill") == _ALL_SKILLS, F.col(column))).over(
            Window.partitionBy("week_start")
        )

    trend = counts.select(
        "week_start",
        "skill",
        "offers",
        (F.col("offers") / weekly_total("offers")).alias("share"),
        F.when(
            weekly_total("before").isNotNull(), F.col("offers") - F.zeroifnull("before")
        ).alias("offers_change"),
    )
    return trend.filter(F.col("skill") != _ALL_SKILLS)


def supply_and_demand(
    offers: DataFrame, resumes: DataFrame, skills: Vocabulary
) -> DataFrame:
    """Return the count and share of offers and resumes that mention each skill."""
    demand = offers.selectExpr("true AS asked", "id", "description")
    mentions = _explode_skill_mentions(
        demand.union(resumes.selectExpr("false", "string(resume_id)", "text")),
        F.col("asked"),
        skills,
    )
    count_exprs = F.count_if("asked").alias("offers"), F.count_if(
        ~F.col("asked")
    ).alias("resumes")
    counts = checkpoint(mentions.groupBy("skill").agg(*count_exprs))
    _, total_offers, total_resumes = counts.filter(
        F.col("skill") == _ALL_SKILLS
    ).first() or (_ALL_SKILLS, 0, 0)
    skill_counts = (
        build_term_table(offers.sparkSession, skills)
        .toDF("skill")
        .join(counts, "skill", "left")
        .fillna(0)
    )
    return skill_counts.withColumns(
        {
            "offer_share": F.try_divide("offers", F.lit(total_offers)),
            "resume_share": F.try_divide("resumes", F.lit(total_resumes)),
        }
    )
