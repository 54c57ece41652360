"""Response schemas, field mappings, defaults and code lookups for the nine boards in the daily run."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.boards.declaration import (
    Board,
    FieldReader,
    DuplicatePolicy,
    day,
    code_label_field,
    constant_field,
    title_case_field,
    joined_list_field,
    first_non_empty_field,
    text,
)
from offerlake.functions.expressions import null_if, or_else
from offerlake.functions.json_values import (
    as_number,
    as_string,
    as_text,
    get_path,
    items,
)
from offerlake.functions.text import join_list
from offerlake.schema import NOT_AVAILABLE, NOT_SPECIFIED

REMOTE = "Remote"

# Per-board mappings from contract code to label.
FRANCE_TRAVAIL_CODES = {
    "MIS": "Mission intérimaire",
    "SAI": "Saisonnier",
    "CCE": "Profession commerciale",
    "FRA": "Franchise",
    "LIB": "Libéral",
    "REP": "Reprise d'entreprise",
    "TTI": "Temps partiel",
    "DIN": "CDI Intérimaire",
}
LINKEDIN_CODES = {
    "FULL_TIME": "CDI",
    "PART_TIME": "Temps partiel",
    "CONTRACT": "CDD",
    "INTERNSHIP": "Stage",
    "TEMPORARY": "Mission intérimaire",
    "": NOT_SPECIFIED,
}

# Jobicy doesn't support search, so its postings are filtered by these title keywords instead.
DATA_TITLE_KEYWORDS = (
    "data",
    "analyst",
    "scientist",
    "engineer",
    "ml",
    "ai",
    "machine learning",
)


def _format_adzuna_salary(posting: Column) -> Column:
    bounds = [
        F.rint(posting[name]).try_cast("decimal(38,0)")
        for name in ("salary_min", "salary_max")
    ]
    return F.when(
        posting["salary_min"] != 0, F.concat(F.concat_ws("–", *bounds), F.lit("€"))
    ).otherwise(NOT_SPECIFIED)


ADZUNA = Board(
    name="adzuna",
    postings_at="$.results",
    schema="""
        title string, company struct<display_name: string>, location struct<display_name: string>,
        contract_type string, salary_min double, salary_max double, description string, created string,
        redirect_url string""",
    fields={
        "titre": text("title", NOT_SPECIFIED),
        "entreprise": text("company.display_name", NOT_SPECIFIED),
        "ville": text("location.display_name", NOT_SPECIFIED),
        "contrat": text("contract_type", NOT_SPECIFIED),
        "salaire": _format_adzuna_salary,
        "description": text("description"),
        "date_publication": day("created"),
        "url": text("redirect_url"),
        "source": constant_field("adzuna"),
    },
)

FRANCE_TRAVAIL = Board(
    name="france_travail",
    postings_at="$.resultats",
    schema="""
        id string, intitule string, entreprise struct<nom: string>,
        lieuTravail struct<libelle: string, codePostal: string>, typeContrat string,
        salaire struct<libelle: string>, experienceLibelle string, competences array<struct<libelle: string>>,
        description string, dateCreation string, origineOffre struct<urlOrigine: string>""",
    fields={
        "id": text("id"),
        "titre": title_case_field("intitule"),
        "entreprise": text("entreprise.nom", NOT_SPECIFIED),
        "ville": text("lieuTravail.libelle", NOT_SPECIFIED),
        "code_postal": text("lieuTravail.codePostal"),
        "contrat": code_label_field("typeContrat", FRANCE_TRAVAIL_CODES),
        "salaire": text("salaire.libelle", NOT_SPECIFIED),
        "experience": text("experienceLibelle", NOT_SPECIFIED),
        "competences": joined_list_field("competences.libelle"),
        "description": text("description"),
        "date_publication": day("dateCreation"),
        "url": text("origineOffre.urlOrigine"),
        "source": constant_field("France Travail"),
    },
    repeats=DuplicatePolicy.DROP_AFTER_SCREENING,
    screened=False,
    description_length=2000,
    snapshot_format="csv",
)


def _format_arbeitnow_tags(posting: Column) -> Column:
    tags = F.array_compact(posting["tags"])
    return F.when(F.array_size(tags) > 0, join_list(tags)).otherwise(NOT_SPECIFIED)


def _parse_arbeitnow_date(posting: Column) -> Column:
    created_at = posting["created_at"]
    is_present = (as_text(created_at) != "") & ~as_number(created_at).eqNullSafe(0)
    return F.when(is_present, F.substring(as_text(created_at), 1, 10)).otherwise(
        NOT_SPECIFIED
    )


ARBEITNOW = Board(
    name="arbeitnow",
    postings_at="$.data",
    schema="""
        slug string, title string, company_name string, location string, remote boolean, tags array<string>,
        description string, created_at variant, url string""",
    fields={
        "id": text("slug"),
        "titre": title_case_field("title"),
        "entreprise": text("company_name", NOT_SPECIFIED),
        "ville": text("location", NOT_SPECIFIED),
        "code_postal": constant_field(""),
        "contrat": lambda posting: F.when(posting["remote"], REMOTE).otherwise("CDI"),
        "salaire": constant_field(NOT_SPECIFIED),
        "experience": constant_field(NOT_SPECIFIED),
        "competences": _format_arbeitnow_tags,
        "competences_extraites": _format_arbeitnow_tags,
        "description": text("description"),
        "date_publication": _parse_arbeitnow_date,
        "url": text("url"),
        "source": constant_field("Arbeitnow"),
    },
    repeats=DuplicatePolicy.DROP_AFTER_SCREENING,
    snapshot_format="csv",
)


def _format_findwork_keywords(posting: Column) -> Column:
    names = F.transform(
        posting["keywords"],
        lambda item: F.coalesce(as_text(item), as_text(get_path(item, "$.name"))),
    )
    return or_else(join_list(names), "")


FINDWORK = Board(
    name="findwork",
    postings_at="$.results",
    schema="""
        id string, role string, title string, company_name string, location string, remote boolean,
        keywords array<variant>, text string, date_posted string, url string""",
    fields={
        "id": first_non_empty_field("id", default=None),
        "titre": first_non_empty_field("role", "title", default=NOT_SPECIFIED),
        "entreprise": text("company_name", NOT_SPECIFIED),
        "ville": first_non_empty_field("location", default=REMOTE),
        "contrat": lambda posting: F.when(posting["remote"], REMOTE).otherwise(
            NOT_AVAILABLE
        ),
        "salaire": constant_field(NOT_SPECIFIED),
        "competences": _format_findwork_keywords,
        "description": text("text"),
        "date_publication": day("date_posted"),
        "url": text("url"),
        "source": constant_field("findwork"),
    },
    repeats=DuplicatePolicy.DROP_BEFORE_SCREENING,
)

THE_MUSE = Board(
    name="themuse",
    postings_at="$.results",
    schema="""
        name string, company struct<name: string>, locations array<struct<name: string>>,
        levels array<struct<name: string>>, contents string, publication_date string,
        refs struct<landing_page: string>""",
    fields={
        "titre": text("name", NOT_AVAILABLE),
        "entreprise": text("company.name", NOT_AVAILABLE),
        "ville": text("locations.0.name", REMOTE),
        "contrat": constant_field(NOT_AVAILABLE),
        "salaire": constant_field(NOT_SPECIFIED),
        "experience": text("levels.0.name"),
        "description": text("contents"),
        "date_publication": day("publication_date"),
        "url": text("refs.landing_page"),
        "source": constant_field("themuse"),
    },
)


def _name_or_text(field: str, key: str) -> FieldReader:
    """Build a reader for a field that is either an object containing ``key`` or a plain string."""

    def read(posting: Column) -> Column:
        value = posting[field]
        return F.coalesce(
            as_text(get_path(value, f"$.{key}")),
            null_if(as_string(value), ""),
            F.lit(NOT_SPECIFIED),
        )

    return read


def _format_linkedin_salary(posting: Column) -> Column:
    min_salary, max_salary, currency = (
        posting["salary"][name] for name in ("min", "max", "currency")
    )
    salary_text = F.concat_ws(" ", F.concat_ws(" - ", min_salary, max_salary), currency)
    return F.when(
        F.coalesce(min_salary, max_salary).isNotNull(), salary_text
    ).otherwise(NOT_SPECIFIED)


def _format_linkedin_skills(posting: Column) -> Column:
    joined_skills = join_list(F.transform(items(posting["skills"]), as_text))
    return F.coalesce(joined_skills, as_string(posting["skills"]), F.lit(""))


LINKEDIN = Board(
    name="linkedin",
    postings_at="$",
    schema="""
        id string, title string, company variant, location variant, contract_type string,
        salary struct<min: string, max: string, currency: string>, experience_level string, skills variant,
        description string, created_at string, url string""",
    fields={
        "id": text("id"),
        "titre": title_case_field("title"),
        "entreprise": _name_or_text("company", "name"),
        "ville": _name_or_text("location", "city"),
        "code_postal": constant_field(""),
        "contrat": code_label_field("contract_type", LINKEDIN_CODES),
        "salaire": _format_linkedin_salary,
        "experience": text("experience_level", NOT_SPECIFIED),
        "competences": _format_linkedin_skills,
        "competences_extraites": _format_linkedin_skills,
        "description": text("description"),
        "date_publication": day("created_at"),
        "url": text("url"),
        "source": constant_field("LinkedIn"),
    },
    repeats=DuplicatePolicy.DROP_AFTER_SCREENING,
    snapshot_format="csv",
)


def _get_jsearch_contract_type(posting: Column) -> Column:
    return F.when(posting["job_is_remote"], "CDI").otherwise(
        or_else(posting["job_employment_type"], NOT_SPECIFIED)
    )


JSEARCH = Board(
    name="jsearch",
    postings_at="$.data",
    schema="""
        job_id string, job_title string, employer_name string, job_city string, job_is_remote boolean,
        job_employment_type string, job_min_salary string, job_max_salary string,
        job_required_experience struct<required_experience_in_months: string>,
        job_required_skills array<string>, job_description string, job_posted_at_datetime_utc string,
        job_apply_link string""",
    fields={
        "id": text("job_id"),
        "titre": title_case_field("job_title"),
        "entreprise": text("employer_name", NOT_SPECIFIED),
        "ville": text("job_city", NOT_SPECIFIED),
        "code_postal": constant_field(""),
        "contrat": _get_jsearch_contract_type,
        "salaire": lambda posting: F.concat_ws(
            " - ", posting["job_min_salary"], posting["job_max_salary"]
        ),
        "experience": text(
            "job_required_experience.required_experience_in_months", NOT_SPECIFIED
        ),
        "competences": joined_list_field("job_required_skills"),
        "description": text("job_description"),
        "date_publication": day("job_posted_at_datetime_utc"),
        "url": text("job_apply_link"),
        "source": constant_field("JSearch/Indeed"),
    },
    repeats=DuplicatePolicy.DROP_AFTER_SCREENING,
    snapshot_format="csv",
)

REMOTIVE = Board(
    name="remotive",
    postings_at="$.jobs",
    schema="""
        title string, company_name string, candidate_required_location string, job_type string, salary string,
        tags array<string>, description string, publication_date string, url string""",
    fields={
        "titre": text("title", NOT_AVAILABLE),
        "entreprise": text("company_name", NOT_AVAILABLE),
        "ville": text("candidate_required_location", REMOTE),
        "contrat": text("job_type", NOT_AVAILABLE),
        "salaire": first_non_empty_field("salary", default=NOT_SPECIFIED),
        "competences": joined_list_field("tags"),
        "description": text("description"),
        "date_publication": day("publication_date"),
        "url": text("url"),
        "source": constant_field("remotive"),
    },
)


def _format_jobicy_salary(posting: Column) -> Column:
    min_salary = posting["salaryMin"]
    salary_text = F.concat_ws(
        " ",
        F.concat_ws("–", min_salary, posting["salaryMax"]),
        posting["salaryCurrency"],
    )
    return F.when(min_salary.try_cast("double") != 0, salary_text).otherwise(
        NOT_SPECIFIED
    )


JOBICY = Board(
    name="jobicy",
    postings_at="$.jobs",
    schema="""
        jobTitle string, companyName string, jobGeo string, jobType array<string>, salaryMin string,
        salaryMax string, salaryCurrency string, jobIndustry array<string>, jobExcerpt string, pubDate string,
        url string""",
    fields={
        "titre": text("jobTitle", NOT_AVAILABLE),
        "entreprise": text("companyName", NOT_AVAILABLE),
        "ville": text("jobGeo", REMOTE),
        "contrat": joined_list_field("jobType"),
        "salaire": _format_jobicy_salary,
        "competences": joined_list_field("jobIndustry"),
        "description": text("jobExcerpt"),
        "date_publication": day("pubDate"),
        "url": text("url"),
        "source": constant_field("jobicy"),
    },
    title_keywords=DATA_TITLE_KEYWORDS,
)

BOARDS = (
    ADZUNA,
    FRANCE_TRAVAIL,
    ARBEITNOW,
    FINDWORK,
    THE_MUSE,
    LINKEDIN,
    JSEARCH,
    REMOTIVE,
    JOBICY,
)
