"""Generate batch offer recommendations for all candidates and evaluate their quality."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.vectors import is_valid_vector
from offerlake.operators import resumes
from offerlake.operators.learning import embeddings
from offerlake.operators.matching import (
    by_rules,
    by_text,
    by_vectors,
    evaluation,
    profiles,
)
from offerlake.operators.matching.resume_bank import match_resume_bank
from offerlake.operators.resumes import Extractor
from offerlake.operators.search.arrays import pack_embeddings
from offerlake.operators.search.cells import COSINE, CellIndex
from offerlake.plans import inputs
from offerlake.plans.resumes import extract_resume_text, build_resume_profiles
from offerlake.rules import DEFAULT_RULES, Rules
from offerlake.runtime import (
    checkpoint,
    run_in_parallel,
    measure,
    resolve_output_folder,
)
from offerlake.sources.catalog import read_table
from offerlake.sources.documents import simple_pdf_text
from offerlake.sources.exports import write_report
from offerlake.sources.files import resume_files
from offerlake.sources.tables import VersionedFolder

log = logging.getLogger(__name__)

MATCH_COLUMNS = ("profile_id", "rank", "id")
DISPLAY_COLUMNS = ("titre", "entreprise", "ville", "contrat", "salaire", "source")


def quarantine_invalid_profiles(
    profiles_with_status: DataFrame, out_dir: str | None
) -> DataFrame:
    """The valid profiles. The others are set aside under ``reports/rejected_profiles`` with their reason."""
    write_report(
        profiles.filter_rejected(profiles_with_status),
        resolve_output_folder(profiles_with_status.sparkSession, out_dir),
        "rejected_profiles",
    )
    return profiles.filter_valid(profiles_with_status)


def validate_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each profile's status and query text, and write valid and rejected profiles to separate reports."""
    out_dir = resolve_output_folder(spark, out_dir)
    profiles_with_status = inputs.load_profiles_with_status(spark, data_dir).select(
        "profile_id", "status", "top_k", "query_text"
    )
    write_report(
        quarantine_invalid_profiles(profiles_with_status, out_dir),
        out_dir,
        "valid_profiles",
    )
    return profiles_with_status


def recommend_by_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank silver offers for each candidate by title keywords, skills, contract and city."""
    requests = quarantine_invalid_profiles(
        inputs.load_profiles_with_status(spark, data_dir), out_dir
    )
    matches = by_rules.match_by_rules(
        requests, inputs.load_silver_with_record_id(spark, data_dir, rules, out_dir)
    )
    return matches.select(
        "profile_id", "rank", "record_id", *by_rules.OFFER_DETAILS, "score"
    )


def recommend_from_resumes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    pdf_text: Extractor = simple_pdf_text,
) -> DataFrame:
    """Rank offers using the title and skills from each uploaded resume and the contract and city from its request.

    Only resumes referenced by a search request are parsed.
    """
    resume_requests = read_table(spark, data_dir, "candidate_profiles").dropna(
        subset=["resume_id"]
    )
    referenced_files = resume_files(spark, data_dir).join(
        resume_requests, "resume_id", "left_semi"
    )
    texts = checkpoint(resumes.extract_texts(referenced_files, pdf_text))
    profiles_with_status = profiles.with_resumes(
        resume_requests, texts, build_resume_profiles(texts, data_dir, rules)
    )
    offers = inputs.load_silver_with_record_id(spark, data_dir, rules, out_dir)
    matches = by_rules.match_by_rules(
        quarantine_invalid_profiles(profiles_with_status, out_dir),
        offers,
        profile_details=["resume_id"],
    )
    return matches.select(
        "profile_id", "rank", "resume_id", "record_id", *by_rules.OFFER_DETAILS, "score"
    )


def match_all_resumes(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    pdf_text: Extractor = simple_pdf_text,
) -> DataFrame:
    """Return the top 10 stored offers for each resume, ranked by title keywords and skills."""
    resume_profiles = build_resume_profiles(
        extract_resume_text(spark, data_dir, pdf_text), data_dir, rules
    )
    return match_resume_bank(
        resume_profiles, inputs.load_stored_offers(spark, data_dir, spread=True)
    )


def recommend_semantic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: embeddings.Encoder | None = None,
) -> DataFrame:
    """Return the nearest stored offers for each valid profile by cosine similarity of their embeddings.

    ``encoder`` is required only if the vector store was refreshed with a custom encoder.
    """
    requests = quarantine_invalid_profiles(
        inputs.load_profiles_with_status(spark, data_dir), out_dir
    )
    return _rank_nearest_offers(
        *inputs.load_search_embeddings(requests, data_dir, out_dir, encoder)
    )


def _rank_nearest_offers(requests: DataFrame, offers: DataFrame) -> DataFrame:
    matches = by_vectors.match_by_cosine(requests, offers, DISPLAY_COLUMNS)
    return matches.select(
        *MATCH_COLUMNS, *DISPLAY_COLUMNS, F.round("score", 4).alias("score")
    )


def recommend_with_pretrained_encoder(
    spark: SparkSession,
    data_dir: str,
    encoder: embeddings.Encoder | None = None,
    fallback: embeddings.Encoder | None = embeddings.hashing_encoder,
) -> DataFrame:
    """Encode the raw text of offers and requests, then rank as :func:`recommend_semantic` does.

    The default encoder is the pretrained sentence model. If sentence-transformers is missing on the executors,
    use ``fallback``, or raise if it is None. The ``encoder`` column records which encoder was used.
    """
    if encoder is None and embeddings.executors_have_sentence_models(spark):
        encoder = embeddings.sentence_encoder()
    elif encoder is None:
        if fallback is None:
            raise ModuleNotFoundError(
                "The executors lack sentence-transformers, and no fallback is allowed."
            )
        log.warning(
            "The executors lack sentence-transformers; ranking with the encoder '%s' instead.",
            fallback.name,
        )
        encoder = fallback
    queries = inputs.load_valid_profiles(spark, data_dir).select(
        *by_vectors.REQUEST_COLUMNS, F.col("query_text").alias("text")
    )
    offers = embeddings.with_offer_text(
        inputs.load_stored_offers(spark, data_dir, spread=True)
    )
    return _rank_nearest_offers(
        checkpoint(encoder(queries)), encoder(offers)
    ).withColumn("encoder", F.lit(encoder.name))


def recommend_semantic_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rebuild: bool = True
) -> DataFrame:
    """Recommend offers by approximate nearest neighbor (ANN) search, for when exact search is too expensive.

    The index is stored under ``vector_index/``. If ``rebuild`` is false, an existing index is reused and
    only the cells nearest to the query vectors are read.
    """
    index_folder = VersionedFolder(
        spark, f"{resolve_output_folder(spark, out_dir)}/vector_index"
    )
    requests, embedded_offers = inputs.load_search_embeddings(
        inputs.load_valid_profiles(spark, data_dir), data_dir, out_dir
    )
    requests = requests.filter(is_valid_vector())
    if index_folder.exists() and not rebuild:
        index = CellIndex.load(spark, index_folder.versions()[-1], COSINE)
        return by_vectors.match_in_index(requests, index).select(
            *MATCH_COLUMNS, "score"
        )

    offers = embedded_offers.select("id", "embedding")
    points, queries = run_in_parallel(
        spark,
        lambda: measure(pack_embeddings(offers).drop("point")),
        lambda: measure(requests),
    )
    if not points.rows:
        return by_vectors.match_by_cosine(requests, offers).select(
            *MATCH_COLUMNS, "score"
        )
    index = CellIndex.build(points, COSINE, queries, profiles.MAX_TOP_K)
    version = index_folder.next_version()
    matches, _ = run_in_parallel(
        spark,
        lambda: by_vectors.match_in_index(queries.frame, index),
        lambda: index.save(version),
    )
    index_folder.commit(version)
    return matches.select(*MATCH_COLUMNS, "score")


def audit_index_recall(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the vector index's recall against exact search per candidate, building the index if none exists.

    Exact results come from the current vector store, so a drop in recall indicates that the stored index
    is stale and should be rebuilt.
    """
    requests, offers = inputs.load_search_embeddings(
        inputs.load_valid_profiles(spark, data_dir), data_dir, out_dir
    )
    approx_matches = recommend_semantic_approx(spark, data_dir, out_dir, rebuild=False)
    return evaluation.compute_ann_recall(
        approx_matches, by_vectors.match_by_cosine(requests, offers), "profile_id"
    )


def recommend_above_threshold(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each candidate's top offers that meet the similarity threshold, with the total qualifying count."""
    requests, offers = inputs.load_search_embeddings(
        inputs.load_valid_profiles(spark, data_dir), data_dir
    )
    return by_vectors.match_above_threshold(requests, offers, rules.similarity).select(
        *MATCH_COLUMNS, "score", "qualifying"
    )


def recommend_hybrid(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank offers for each candidate by a weighted sum of vector similarity and skill overlap."""
    requests, offers = inputs.load_search_embeddings(
        inputs.load_valid_profiles(spark, data_dir), data_dir
    )
    return by_vectors.match_hybrid(requests, offers, rules.similarity).select(
        *MATCH_COLUMNS, "cosine", "overlap", "score"
    )


def recommend_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stored offers against each candidate's query text by TF-IDF, which needs no external model."""
    offers = embeddings.with_offer_text(
        inputs.load_stored_offers(spark, data_dir, spread=True)
    )
    return by_text.match_by_text(
        inputs.load_valid_profiles(spark, data_dir), offers
    ).select(*MATCH_COLUMNS, "score")


def explain_matches(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return human-readable explanations for each recommendation from :func:`recommend_semantic`."""
    requests, offers = inputs.load_search_embeddings(
        inputs.load_valid_profiles(spark, data_dir), data_dir
    )
    return by_vectors.match_with_explanations(
        requests, offers, rules.explanation
    ).select(*MATCH_COLUMNS, "reasons")


def evaluate_rule_matches(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute precision@5 and recall@5 of the rule-based recommendations for each valid profile."""
    requests = inputs.load_valid_profiles(spark, data_dir)
    offers = inputs.load_silver_with_record_id(spark, data_dir, rules)
    fields = (*evaluation.RELEVANCE_FIELDS, "competences_extraites")
    return evaluation.precision_and_recall(
        requests, by_rules.match_by_rules(requests, offers, fields), offers, fields
    )


def evaluate_semantic_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@5 and recall@5 of semantic matches, using the same keywords as the rule-based evaluation."""
    requests, embedded_offers = inputs.load_search_embeddings(
        inputs.load_valid_profiles(spark, data_dir), data_dir
    )
    requests = requests.filter(is_valid_vector())
    matches = by_vectors.match_by_cosine(
        requests, embedded_offers, evaluation.RELEVANCE_FIELDS
    )
    offers = inputs.load_stored_offers(spark, data_dir, spread=True)
    return evaluation.precision_and_recall(requests, matches, offers)
