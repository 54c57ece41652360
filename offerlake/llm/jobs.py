"""Corpus jobs. Each applies one operator, with its production settings, to full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding, label), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``conversations``
(conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import url_filter
from offerlake.llm.decontamination import find_contamination, count_contaminated_words
from offerlake.llm.filter_audit import QUALITY_FLAGS, audit_filters, flag_quality_issues
from offerlake.llm.language_model import score_texts, train_language_model
from offerlake.llm.mixing import mix_sources
from offerlake.llm.neighbours import nearest_neighbours
from offerlake.llm.packing import pack_documents
from offerlake.llm.prefix_trie import build_prefix_trie, with_ending_digests
from offerlake.llm.secret_scan import PATTERN_KINDS, find_secrets
from offerlake.llm.text_dedup import cluster_near_duplicates
from offerlake.llm.token_counts import count_tokens
from offerlake.llm.tokenizing import tokenizer_path
from offerlake.llm.toxicity import score_toxicity, train_toxicity
from offerlake.llm.url_filter import UrlRule
from offerlake.llm.vector_dedup import cluster_near_duplicate_vectors
from offerlake.operators.keyed import Lookup
from offerlake.runtime import checkpoint
from offerlake.sources.catalog import repartition_if_small, table_path

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has too few files to use all cores."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"),
        table_path(data_dir, "documents"),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``; false for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a maximum-entropy language model and its unigram baseline.

    One document in seven is held out of training to measure how well the model generalises.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    metadata_cols = {
        "held_out": held_out,
        "train_tokens": F.lit(model.tokens).cast("long"),
    }
    scored = score_texts(docs, model).withColumns(metadata_cols)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other vectors, by Euclidean distance, for each vector whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return cluster_near_duplicates(read_documents(spark, data_dir), threshold=0.85)


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster, linking same-label vectors with cosine similarity >= 0.93."""
    return cluster_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with source weights cycling through 5, 2, 1.

    ``places`` lists the position of each sampled copy of the document as 'shard:place'.
    """
    mix = mix_sources(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    positions = F.array_join(
        F.sort_array(F.collect_list(F.concat_ws(":", "shard", "place"))), ","
    ).alias("places")
    usage = mix.rows.groupBy("lot").agg(F.count("*").alias("uses"), positions)
    doc_usage = mix.ledger.join(usage, "lot", "left").fillna({"uses": 0, "places": ""})
    return doc_usage.selectExpr(
        "doc_id", "size", "source_size", "target", "size * uses AS taken", "places"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the 2,048-token context window."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    counts = count_tokens(docs, tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs,
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    labels: DataFrame | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Allow or block each page URL by the longest matching rule, falling back to classifying its host and path words.

    Loads the model from ``model_dir`` if one exists; otherwise trains one and saves it there. Word segmentation
    is trained on the pages' own text. The blocked training examples are hosts that are blocked in ``labels`` or
    contain a seed word, plus similar hosts found by self-training.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    model = url_filter.UrlModel.load(spark, model_dir) if model_dir else None
    costs = (
        model.costs
        if model
        else url_filter.unigram_costs(pages.selectExpr("html AS text"))
    )
    urls = checkpoint(url_filter.tokenize_urls(pages, costs))
    if not model:
        examples = url_filter.expand_labels_by_self_training(
            url_filter.label_seed_examples(urls), labels
        )
        classifier = url_filter.train_naive_bayes(
            examples, priors=url_filter.prior_counts(costs)
        )
        model = url_filter.UrlModel(costs, classifier)
        if model_dir:
            model.save(model_dir)
    return url_filter.classify_urls(urls, model.bayes, URL_RULES).withColumn(
        "host_words", F.array_join("host_words", " ")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and count its toxic sentences. One document in five is held out of training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = in_fold(5, 0)
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("sentences").alias("n_sentences"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets; return match counts per pattern, a hash of their spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams shared with benchmark items, and hash the matching item ids."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    matches = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark"), window=10
    )
    return matches.withColumn("n_hit", count_contaminated_words()).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation and branch counts and prefix-sharing savings."""
    trie = build_prefix_trie(read_corpus_table(spark, data_dir, "conversations"))
    return with_ending_digests(trie).drop("n_ends", "n_chars")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed by quality filters A to E, per language and for every filter order.

    Good and toxic documents are also counted separately. A document is good or toxic if any of its labels says so.
    """
    flagged = flag_quality_issues(read_documents(spark, data_dir), keep=["lang"])
    aggs = [F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic")]
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(*aggs)
        .filter("quality OR toxic")
    )
    labelled = Lookup(labels, ["doc_id"]).attach(flagged, ["lot"])
    return audit_filters(
        labelled,
        dict(zip("ABCDE", QUALITY_FLAGS)),
        "lang",
        {"good_lost": "quality", "toxic_lost": "toxic"},
    )
