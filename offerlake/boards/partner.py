"""Board definition for a partner feed, declared separately from the built-in boards as any new board would be."""

from offerlake.boards.declaration import (
    Board,
    day,
    constant_field,
    joined_list_field,
    first_non_empty_field,
    text,
)
from offerlake.schema import NOT_SPECIFIED

PARTNER = Board(
    name="partner",
    postings_at="$.vacancies",
    schema="""
        ref string, headline string, employer struct<label: string>, site struct<town: string, zip: string>,
        terms string, stack array<string>, summary string, posted string, link string""",
    fields={
        "id": first_non_empty_field("ref", default=None),
        "titre": text("headline", NOT_SPECIFIED),
        "entreprise": text("employer.label", NOT_SPECIFIED),
        "ville": text("site.town", NOT_SPECIFIED),
        "code_postal": text("site.zip", None),
        "contrat": text("terms", None),
        "competences": joined_list_field("stack"),
        "description": text("summary"),
        "date_publication": day("posted", None),
        "url": text("link"),
        "source": constant_field("partner"),
    },
)
