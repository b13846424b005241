"""Jobs over whole tables that report what each text operator did, in columns easy to compare."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnow.functions.session import ensure_checkpoint_dir
from winnow.llm import (
    decontaminate, fingerprints, lines, merkle, neighbors, packing, phrases, quality, secrets, simhash, warc,
)
from winnow.sources.raw import read_table

HOLDOUT_FOLDS = 5
QUALITY_THRESHOLD = 0.3


def _in_holdout(doc_id: F.Column) -> F.Column:
    """True for the fold of documents that a model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HOLDOUT_FOLDS == 0, F.lit(False))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as a web archive holds it, read back after all pages were written."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archive-{uuid.uuid4().hex}"
    warc.write_warc(read_table(spark, sf_dir, "pages"), path)
    return warc.read_warc(spark, path, payloads=False).select(
        F.col("page_key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document went when packed into training sequences."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a checksum of the certain ones, and all spans."""
    found = secrets.find_secrets(read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["place"] == secrets.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secrets.listing(F.col("base")), 256).alias("base_sha256"),
        secrets.listing(F.array_sort(F.concat("base", "linked"))).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    docs, benchmark = (read_table(spark, sf_dir, t) for t in ("documents", "benchmark"))
    found = decontaminate.find_passages(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "passages.n_words",
        "passages.n_hit",
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        "passages.contaminated",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw the held-out fold's labels."""
    docs, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    model = quality.fit_quality_model(docs, labels.where(~_in_holdout(F.col("doc_id"))))
    scored = docs.select("doc_id", _in_holdout(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def embedding_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbors.nearest_neighbors(vectors, vectors.where("vec_id % 20 = 0"), top=20)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines dropped from every document as shared by many, and a checksum of what is left."""
    kept = lines.drop_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def dataset_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proof that each document belongs to the hash tree over all, with every third one altered since.

    The alteration lowers the letters A-Z of the texts whose id has a CRC-32 that 3 divides.
    """
    docs = read_table(spark, sf_dir, "documents")
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    now = {"text": F.when(picked, lowered).otherwise(F.col("text"))}
    proved = merkle.prove_rows(docs, ["doc_id", "source", "lang", "n_chars", "text"], "doc_id", "lang", now)
    digests = [merkle.as_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root", "folded_root")]
    return proved.select("doc_id", *digests, F.sha2(merkle.as_text(F.col("proof")), 256).alias("proof_sha256"), "verified")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted-vocabulary fingerprints of every document and of an edited copy, and how alike they are."""
    found = fingerprints.compare_with_edits(read_table(spark, sf_dir, "documents"))
    marks = ("fingerprint", "edited_fingerprint")
    return found.withColumns({c: fingerprints.as_text(F.col(c)) for c in marks})


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together most strongly."""
    return phrases.find_collocations(read_table(spark, sf_dir, "documents"))
