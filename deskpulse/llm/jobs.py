"""One job per operator over the Parquet tables in a folder, with production settings.

Each function takes ``(spark, location)``, where ``location`` holds
``documents.parquet`` and the other text tables, and returns one row per
document or page.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.materialize import materialize
from deskpulse.llm import byte_bpe, exact_dedup, mixing, ngram_join, quality, secrets, simhash, surrogates, toxicity, warc

logger = logging.getLogger(__name__)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Encode every document and decode the ids again: token count and digests of both."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return (byte_bpe.encode_texts(docs, byte_bpe.read_ranks(), decoded_column="decoded")
            .select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """The document that stays for each document, among texts equal but for white space."""
    return exact_dedup.find_duplicates(read_table(spark, location, "documents"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Probability of each toxicity category and the verdict for every document."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    model = toxicity.train_chain(docs, read_table(spark, location, "labels"))
    return toxicity.score_texts(docs, model).drop("text")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words a mix with fixed source weights takes of every document."""
    return mixing.plan_mix(read_table(spark, location, "documents"))


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents connected by at least 80 % shared five-word n-grams."""
    return ngram_join.similar_groups(read_table(spark, location, "documents"))


def similar_fingerprint_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents connected by SimHash fingerprints that differ in at most four bits."""
    return simhash.similar_fingerprints(read_table(spark, location, "documents"))


def documents_without_personal_data(spark: SparkSession, location: str, key: bytes = b"documents") -> DataFrame:
    """Every document's text with personal data replaced by surrogates.  Pass a secret ``key`` where the result is published."""
    return surrogates.replace_personal_data(read_table(spark, location, "documents").select("doc_id", "text"), key)


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and list each page's record.

    Damaged stretches of the archives are logged as a warning with their number and size.
    """
    records = materialize(warc.read_archives(warc.write_archives(read_table(spark, location, "pages")), with_payload=False), "records")
    gaps = records.where("problem is not null").agg(F.count(F.lit(1)).alias("number"), F.sum("length").alias("size")).first()
    if gaps["number"]:
        logger.warning("%d damaged stretches of %d bytes were set aside in the archives of %s", gaps["number"], gaps["size"], location)
    page = "cast(regexp_extract({}, 'urn:page:(-?[0-9]+)', 1) as bigint)"
    number = lambda column: F.expr(f"if({column} like '%urn:page:%', {page.format(column)}, null)")
    return (records.where("problem is null")
            .select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")))


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secrets.find_secrets(read_table(spark, location, "documents").select("doc_id", "text"))
    basic = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, basic), F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


#: Documents whose score reaches this are predicted to be good.
GOOD_QUALITY = 0.7


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document from a model that never saw the labels of a quarter of the ids."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.train_quality(docs, read_table(spark, location, "labels").where(~held_out))
    return (quality.score_quality(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")))
