"""Parse and analyze uploaded resumes."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators import resumes, trends
from offerlake.operators.resumes import Extractor
from offerlake.operators.vocabulary import RESUME_LISTS, as_vocabulary
from offerlake.plans import inputs
from offerlake.rules import DEFAULT_RULES, Rules
from offerlake.runtime import checkpoint, resolve_output_folder
from offerlake.sources.documents import simple_pdf_text
from offerlake.sources.exports import write_report
from offerlake.sources.files import resume_files


def extract_resume_text(
    spark: SparkSession, data_dir: str, pdf_text: Extractor = simple_pdf_text
) -> DataFrame:
    """Return the extracted text of each PDF or DOCX resume, or the reason the file was rejected."""
    return resumes.extract_texts(resume_files(spark, data_dir), pdf_text).drop(
        "too_large"
    )


def build_resume_profiles(texts: DataFrame, data_dir: str, rules: Rules) -> DataFrame:
    """Build profiles from extracted resume ``texts`` using the job titles and skills in the data folder."""
    spark = texts.sparkSession
    titles = as_vocabulary(inputs.job_titles(spark, data_dir))
    return resumes.to_profiles(
        texts,
        titles,
        inputs.skills(spark, data_dir, rules, RESUME_LISTS),
        rules.current_year,
    )


def parse_resumes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    pdf_text: Extractor = simple_pdf_text,
) -> DataFrame:
    """Each résumé's job title, skills and experience band. Rejected files go to ``reports/rejected_resumes``."""
    texts = checkpoint(resumes.extract_texts(resume_files(spark, data_dir), pdf_text))
    write_report(
        resumes.filter_rejected(texts),
        resolve_output_folder(spark, out_dir),
        "rejected_resumes",
    )
    return build_resume_profiles(texts, data_dir, rules)


def detect_experience(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    pdf_text: Extractor = simple_pdf_text,
) -> DataFrame:
    """Return each candidate's years of experience (stated or inferred from a start year) and experience band."""
    experience = resumes.with_experience(
        extract_resume_text(spark, data_dir, pdf_text), rules.current_year
    )
    return experience.select("resume_id", "years", "experience")


def skill_supply_demand(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    pdf_text: Extractor = simple_pdf_text,
) -> DataFrame:
    """Compare each skill's frequency in stored offers (demand) and in resumes (supply)."""
    return trends.supply_and_demand(
        inputs.load_stored_offers(spark, data_dir, spread=True),
        resumes.filter_readable(extract_resume_text(spark, data_dir, pdf_text)),
        inputs.skills(spark, data_dir, rules, RESUME_LISTS),
    )
