"""Extract text from uploaded resume files and build candidate profiles."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.expressions import or_else
from offerlake.functions.resumes import experience_band, extract_years_of_experience
from offerlake.functions.text import WHITE_SPACE, title_case
from offerlake.operators.dictionary import Vocabulary, with_matched_terms
from offerlake.operators.search.arrays import iter_chunks
from offerlake.runtime import MAX_DECOMPRESSED_BYTES, checkpoint, limit_arrow_batch_size
from offerlake.sources.documents import (
    DecompressionLimitError,
    docx_text,
    simple_pdf_text,
)

MIN_TEXT_LENGTH = 30
MAX_SKILLS = 12
HEADER_LENGTH = 500
# Extracted text can be much larger than its source file, so limit how many are in memory at once.
FILE_BATCH_SIZE = 256

Extractor = Callable[[bytes], str]


def extract_texts(
    files_df: DataFrame, pdf_extractor: Extractor = simple_pdf_text
) -> DataFrame:
    """Extract the text of each file, returning ``(resume_id, status, text, too_large)``.

    File parsing is the only step that runs in Python. ``pdf_extractor`` converts PDF bytes to text.
    ``status`` is 'ok' or the reason ``text`` is null. ``too_large`` flags files that are unreadable
    because their decompressed size exceeds ``spark.offerlake.inflatedBytes``.
    """
    max_bytes = MAX_DECOMPRESSED_BYTES.get(files_df.sparkSession)
    extractors = {
        ".pdf": (
            partial(simple_pdf_text, limit=max_bytes)
            if pdf_extractor is simple_pdf_text
            else pdf_extractor
        ),
        ".docx": partial(docx_text, limit=max_bytes),
    }

    def parse_file(file_name: str, content: bytes) -> tuple[str, str | None, bool]:
        extractor = extractors.get(file_name[file_name.rfind(".") :].lower())
        if extractor is None:
            return "unsupported", None, False
        try:
            text = extractor(content)
        except ImportError:
            raise
        except Exception as error:
            # Corrupt uploads raise many different exceptions, and one bad file must not fail the job.
            return "unreadable", None, isinstance(error, DecompressionLimitError)
        return (
            ("ok", text, False)
            if len(text.strip(WHITE_SPACE)) >= MIN_TEXT_LENGTH
            else ("too_short", None, False)
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, FILE_BATCH_SIZE):
            results = map(
                parse_file,
                batch["file_name"].to_pylist(),
                batch["file_bytes"].to_pylist(),
            )
            columns = map(
                pa.array, zip(*results), (pa.string(), pa.string(), pa.bool_())
            )
            yield pa.record_batch(
                [batch["resume_id"], *columns],
                ["resume_id", "status", "text", "too_large"],
            )

    limit_arrow_batch_size(files_df.sparkSession)
    input_df = files_df.select("resume_id", "file_name", "file_bytes")
    return input_df.mapInArrow(
        parse_batches, "resume_id long, status string, text string, too_large boolean"
    )


def filter_readable(texts_df: DataFrame) -> DataFrame:
    """Return the resumes for which :func:`extract_texts` succeeded."""
    return texts_df.filter(F.col("status") == "ok")


def filter_rejected(texts_df: DataFrame) -> DataFrame:
    """Return the rejected resumes, with the rejection reason in ``status``."""
    return texts_df.filter(F.col("status") != "ok").select(
        "resume_id", "status", "too_large"
    )


def with_experience(texts_df: DataFrame, current_year: int) -> DataFrame:
    """Return readable resumes with their ``lowered`` text, ``years`` of experience and ``experience`` band."""
    lowercased_df = filter_readable(texts_df).withColumn("lowered", F.lower("text"))
    years_df = lowercased_df.withColumn(
        "years", extract_years_of_experience("lowered", current_year)
    )
    return years_df.withColumn("experience", experience_band("years"))


def to_profiles(
    texts_df: DataFrame, titles: Vocabulary, skills: Vocabulary, current_year: int
) -> DataFrame:
    """Return the job title, first ``MAX_SKILLS`` skills and experience band of each readable resume.

    The title is the first of ``titles`` matched in the header, falling back to the full text and then to ''.
    """
    resumes_df = with_experience(texts_df, current_year)
    if isinstance(titles, DataFrame) or isinstance(skills, DataFrame):
        resumes_df = checkpoint(resumes_df)
    header = F.substring("lowered", 1, HEADER_LENGTH)
    fallback = F.when(F.size("in_heading") == 0, F.col("lowered"))
    for output_col, text in {"in_heading": header, "anywhere": fallback}.items():
        resumes_df = with_matched_terms(
            resumes_df, output_col, text, titles, whole_words=False
        )
    return with_matched_terms(resumes_df, "skills", "lowered", skills).select(
        "resume_id",
        or_else(title_case(F.get(F.concat("in_heading", "anywhere"), 0)), "").alias(
            "titre"
        ),
        F.slice("skills", 1, MAX_SKILLS).alias("competences"),
        "experience",
        F.length("text").alias("raw_length"),
    )
