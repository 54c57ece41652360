"""Text helpers for the ``*_sql`` modules, which define each job's expected output as a DuckDB reference query.

The queries run against views of the input tables and favour readability over performance. The tests
compare each job's output with its reference query.
"""

SPACE = r"[\s\v\x{85}\p{Z}]"
NOT_SPECIFIED = "'Non précisé'"
OFFER_COLUMNS = (
    "id, titre, entreprise, ville, code_postal, contrat, salaire, experience, competences, description,"
    " date_publication, url, source"
)


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def is_blank(text: str) -> str:
    return f"(coalesce({trim(text)}, '') = '')"


def title_case(text: str) -> str:
    tokens = rf"regexp_extract_all({text}, '\p{{L}}+|\P{{L}}+|^$')"
    return f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def entries(text: str) -> str:
    """Return SQL that splits a comma-separated string into trimmed, non-empty entries."""
    trimmed_entries = f"list_transform(string_split(coalesce({text}, ''), ','), lambda entry: {trim('entry')})"
    return f"list_filter({trimmed_entries}, lambda entry: entry <> '')"


def mark_word_boundaries(text: str) -> str:
    """Return SQL that lowercases text and wraps each word in delimiters so ``contains`` matches whole words."""
    delimited = rf"regexp_replace(lower({text}), '([^\p{{L}}\p{{N}}_])', chr(2) || '\1' || chr(1), 'g')"
    return f"(chr(1) || {delimited} || chr(2))"


def parse_date(text: str) -> str:
    prefix = f"left({trim(text)}, 10)"
    return rf"""CASE
        WHEN regexp_full_match({prefix}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({prefix}, '%Y-%m-%d')::DATE
        WHEN regexp_full_match({prefix}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({prefix}, '%d/%m/%Y')::DATE END"""


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL that divides two integers and rounds half up to ``scale`` decimal places."""
    return f"((2 * {10**scale} * ({numerator})::HUGEINT + ({denominator})) // nullif(2 * ({denominator}), 0))::DOUBLE / {10**scale}"
