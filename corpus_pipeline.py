"""From raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except the
last preserves its input columns, including any extra ones. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import jobs
from offerlake.llm.mixing import mix_sources
from offerlake.llm.packing import pack_documents
from offerlake.llm.secret_scan import redact_secrets
from offerlake.llm.text_dedup import drop_near_duplicates
from offerlake.llm.tokenizing import tokenizer_path
from offerlake.llm.toxicity import drop_toxic, train_toxicity
from offerlake.runtime import resolve_output_folder
from offerlake.session import build_session
from offerlake.sources.catalog import table_path
from offerlake.sources.filesystem import Location
from offerlake.sources.tables import SnapshotTable


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``labels`` and drop the documents it flags. Without labels, keep all rows."""
    return drop_toxic(
        docs, train_toxicity(docs, jobs.read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` if present. Keep all rows; null text stays null."""
    updates = (
        {"n_chars": F.coalesce(F.length("text").cast("long"), "n_chars")}
        if "n_chars" in docs.columns
        else {}
    )
    return redact_secrets(docs).withColumns(updates)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, using the input's total word count as the budget.

    Each document appears 0 to 3 times. Documents with no words are never sampled.
    """
    input_df = docs.select(
        "doc_id", "source", "text", F.struct("*").dropFields("text").alias("rest")
    )
    mixed_df = mix_sources(input_df, jobs.SOURCE_WEIGHTS).rows
    return mixed_df.select(
        *[
            name if name == "text" else F.col("rest")[name].alias(name)
            for name in docs.columns
        ]
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the packed sequence segments with their token ids."""
    segments_df = pack_documents(
        docs,
        tokenizer_path(jobs.TOKENIZER_FILE),
        jobs.SEQUENCE_TOKENS,
        jobs.EOS_TOKEN_ID,
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage writes a Parquet table named after it in ``out_dir`` (by default under ``spark.checkpoint.dir``),
    which the next stage reads. A rerun skips completed stages unless the input size has changed.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    docs = jobs.read_documents(spark, sf_dir)
    origin = str(
        [
            sf_dir,
            *(
                Location(spark, table_path(sf_dir, name)).usage()
                for name in ("documents", "labels")
            ),
        ]
    )
    for name, stage in STAGES:
        table = SnapshotTable(spark, f"{output_dir}/{name}")
        if table.notes().get("origin") != origin:
            table.replace(stage(spark, docs, sf_dir), origin=origin)
        docs, origin = table.read(), table.last_name()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="where each stage's output goes")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
