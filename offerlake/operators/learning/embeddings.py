"""Text encoders and helpers for incrementally refreshing the vector store."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from importlib.util import find_spec

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.text import extract_index_terms, join_with_spaces
from offerlake.functions.vectors import is_valid_vector
from offerlake.runtime import limit_arrow_batch_size
from offerlake.schema import EMBEDDING_SIZE

Model = Callable[[list[str]], Sequence[Sequence[float]]]

SENTENCE_MODEL = "all-MiniLM-L6-v2"
ENCODE_BATCH_SIZE = 32
TERM_COUNT_BATCH_SIZE = 512
# The sentence model truncates input at 256 tokens, and a French or German word is about two tokens.
WORDS_PER_PASSAGE = 100
# Encoder name for vectors that don't record one, i.e. those from the input tables.
EXTERNAL_ENCODER_NAME = "external"


@dataclass(frozen=True)
class Encoder:
    """Adds an ``embedding`` for the non-null ``text`` column. Only vectors with the same encoder ``name`` are comparable."""

    name: str
    encode: Callable[[DataFrame], DataFrame]

    def __call__(self, texts: DataFrame) -> DataFrame:
        return self.encode(texts)


class MixedEncoders(ValueError):
    """Raised when vectors from different encoders would be compared."""


def with_offer_text(offers: DataFrame) -> DataFrame:
    """Add a ``text`` column that concatenates each offer's title, skills and description."""
    return offers.withColumn(
        "text", join_with_spaces("titre", "competences", "description")
    )


def _encode_hashed_words(texts: DataFrame) -> DataFrame:
    tokenized = texts.withColumn(
        "_words", F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    )
    hashed = HashingTF(
        numFeatures=EMBEDDING_SIZE, binary=True, inputCol="_words", outputCol="_slots"
    ).transform(tokenized)
    return hashed.withColumn(
        "embedding", vector_to_array(F.col("_slots"), "float32")
    ).drop("_words", "_slots")


def _encode_term_counts(texts: DataFrame) -> DataFrame:
    def hash_to_bucket(term: Column) -> Column:
        return (
            F.conv(F.substring(F.md5(term), 1, 8), 16, 10).cast("long") % EMBEDDING_SIZE
        )

    def count_terms(buckets: pa.Array) -> pa.Array:
        offsets = np.arange(len(buckets) + 1, dtype=np.int32) * EMBEDDING_SIZE
        flat_indices = (
            np.repeat(offsets[:-1], buckets.value_lengths().to_numpy())
            + buckets.flatten().to_numpy()
        )
        return pa.ListArray.from_arrays(
            offsets, np.bincount(flat_indices, minlength=offsets[-1]).astype(np.float32)
        )

    def count_terms_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for buckets in batches:
            for start in range(0, len(buckets), TERM_COUNT_BATCH_SIZE):
                yield count_terms(buckets.slice(start, TERM_COUNT_BATCH_SIZE))

    limit_arrow_batch_size(texts.sparkSession)
    return texts.withColumn(
        "embedding",
        F.arrow_udf(count_terms_in_batches, "array<float>")(
            F.transform(extract_index_terms("text"), hash_to_bucket)
        ),
    )


# These encoders need no model and are lexical rather than semantic. The first sets a binary hashed feature for
# each word. The second counts terms in MD5 hash buckets, so any system can reproduce its vectors.
hashing_encoder = Encoder("default", _encode_hashed_words)
term_count_encoder = Encoder("term-counts", _encode_term_counts)


def model_encoder(
    load_model: Callable[[], Model],
    batch_size: int = ENCODE_BATCH_SIZE,
    name: str = "custom",
) -> Encoder:
    """Wrap a model in an encoder. Each task calls ``load_model`` once and encodes its texts in batches."""

    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for batch in batches:
            # Deduplicate so reposts are encoded once, and sort by length to reduce padding in each model call.
            unique_texts = sorted(batch.unique(), key=len)
            vectors_by_text = {}
            for start in range(0, len(unique_texts), batch_size):
                text_batch = unique_texts[start : start + batch_size]
                vectors_by_text.update(
                    zip(
                        text_batch,
                        np.asarray(model(text_batch), np.float32),
                        strict=True,
                    )
                )
            yield pd.Series([vectors_by_text[text] for text in batch], dtype=object)

    return Encoder(
        name,
        lambda texts: texts.withColumn(
            "embedding", F.pandas_udf(embed, "array<float>")("text")
        ),
    )


def with_passage_pooling(
    model: Model, words_per_passage: int = WORDS_PER_PASSAGE
) -> Model:
    """Wrap a model to avoid truncation by encoding each text as the length-weighted mean of its passage vectors."""

    def split_into_passages(text: str) -> list[list[str]]:
        words = text.split() or [""]
        return [
            words[start : start + words_per_passage]
            for start in range(0, len(words), words_per_passage)
        ]

    def encode(texts: list[str]) -> list[np.ndarray]:
        passages_per_text = [split_into_passages(text) for text in texts]
        vectors = iter(
            model(
                [
                    " ".join(words)
                    for passages in passages_per_text
                    for words in passages
                ]
            )
        )
        return [
            np.average(
                [next(vectors) for _ in passages],
                axis=0,
                weights=list(map(len, passages)),
            )
            for passages in passages_per_text
        ]

    return encode


def sentence_encoder(model_name: str = SENTENCE_MODEL) -> Encoder:
    """Return a pretrained sentence encoder. Executors need ``sentence-transformers`` and the model weights."""

    def load_model() -> Model:
        from sentence_transformers import SentenceTransformer

        return with_passage_pooling(SentenceTransformer(model_name).encode)

    return model_encoder(load_model, name=model_name)


def executors_have_sentence_models(spark: SparkSession) -> bool:
    """Run one task to check whether the package required by :func:`sentence_encoder` is installed on its executor."""

    def check_package(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"found": [find_spec("sentence_transformers") is not None]})
            for _ in batches
        )

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_package, "found boolean")
        .first()
        .found
    )


def get_encoder_name(store: DataFrame) -> str | None:
    """Return the encoder name of ``store``, or None if it is empty. Raise :class:`MixedEncoders` if it has several."""
    if "encoder" not in store.columns:
        return EXTERNAL_ENCODER_NAME
    names = sorted(name for (name,) in store.select("encoder").distinct().collect())
    if len(names) > 1:
        raise MixedEncoders(
            f"The vector store mixes the encoders {', '.join(names)}; rebuild it with one of them."
        )
    return names[0] if names else None


def resolve_encoder(name: str, custom_encoder: Encoder | None = None) -> Encoder:
    """Resolve ``name`` to ``custom_encoder`` if given, else to a built-in. Raise :class:`MixedEncoders` on no match."""
    for encoder in (
        [custom_encoder]
        if custom_encoder
        else [hashing_encoder, term_count_encoder, sentence_encoder()]
    ):
        if encoder.name == name:
            return encoder
    raise MixedEncoders(
        f"The vector store was made by the encoder {name}; pass that one to search it."
    )


def to_store_entries(store: DataFrame) -> DataFrame:
    """Return ``store`` as ``(id, text_md5, embedding, encoder, usable)``. ``usable`` lets a refresh skip reading vectors."""
    defaults = {"encoder": F.lit(EXTERNAL_ENCODER_NAME), "usable": is_valid_vector()}
    entries = store.withColumns(
        {name: value for name, value in defaults.items() if name not in store.columns}
    )
    return entries.select("id", "text_md5", "embedding", *defaults)


def encode_offers(offers: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode ``offers`` into vector store entries."""
    texts = with_offer_text(offers).select(
        "id", "text", F.md5("text").alias("text_md5")
    )
    return to_store_entries(encoder(texts).withColumn("encoder", F.lit(encoder.name)))


def is_reusable(required_encoder: Encoder | None = None) -> Column:
    """Return whether an entry can be reused for unchanged text: it is usable and matches ``required_encoder``, if given."""
    return F.col("usable") & (
        F.col("encoder") == required_encoder.name if required_encoder else F.lit(True)
    )


def pending_changes(
    offers: DataFrame, entries: DataFrame, required_encoder: Encoder | None = None
) -> DataFrame:
    """Return ``(id, action)`` for each out-of-date id, comparing ids and text hashes without reading vectors.

    The action is 'added' for an offer with no entry, 'dropped' for an entry with no offer, and 'rebuilt' otherwise.
    """
    current_hashes = with_offer_text(offers).select(
        "id", F.md5("text").alias("current_md5")
    )
    joined = current_hashes.join(
        entries.select(
            "id", "text_md5", is_reusable(required_encoder).alias("reusable")
        ),
        "id",
        "full",
    )
    is_fresh = F.col("reusable") & F.col("text_md5").eqNullSafe(F.col("current_md5"))
    action = (
        F.when(F.isnull("current_md5"), "dropped")
        .when(F.isnull("reusable"), "added")
        .when(~is_fresh, "rebuilt")
    )
    return joined.select("id", action.alias("action")).dropna()
