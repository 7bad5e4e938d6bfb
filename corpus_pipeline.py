"""From raw documents to token ids, stage by stage.

Each stage takes ``(spark, docs, location)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.materialize import materialize
from deskpulse.llm import byte_bpe, exact_dedup, mixing, ngram_join, toxicity
from deskpulse.llm.jobs import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the documents that the toxicity chain, trained on ``labels``, doesn't reject.

    NULL and empty texts stay; without labels of both kinds every document stays.
    """
    model = toxicity.train_chain(docs, read_table(spark, location, "labels"))
    return toxicity.score_texts(docs, model, prefix="__p_", verdict="__toxic").where("not __toxic").select(*docs.columns)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group whose texts are equal but for white space: the one with the smallest id.

    NULL texts equal empty ones.  Rows that repeat both id and text stay or go together.
    """
    kept = exact_dedup.find_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256").distinct()
    digest = F.sha2(exact_dedup.normalised(docs["text"]), 256)
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & (digest == kept["text_sha256"]), "left_semi")


def remove_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group connected by similar texts: the one with the smallest id.

    Documents without words and rows without an id stay.
    """
    gone = ngram_join.similar_groups(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share of the words, in random order."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of each document, with their number and whether decoding gives the text back.

    NULL and empty texts have no ids.
    """
    decoded = byte_bpe.encode_texts(docs.select("doc_id", "source", "text"), byte_bpe.read_ranks(), decoded_column="decoded")
    return decoded.select("doc_id", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near duplicates", remove_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, location, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
