"""The corpus operators applied to a folder of input tables.

Each function takes a Spark session and the folder with the tables as Parquet,
runs one operator with its production settings over the whole table and returns
one result row per document, page or match.  Digests of long outputs (token
ids, decoded bytes) stand in for them, so results stay small to compare.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import (
    byte_pairs,
    compression,
    language,
    license_scan,
    near_duplicates,
    packing,
    secret_scan,
    token_files,
    toxicity,
    url_filter,
    vector_codes,
    vector_search,
    whitening,
)
from salesflow.llm.storage import written
from salesflow.operators.joins import lookup_join
from salesflow.session import new_run_dir
from salesflow.sources.tables import read_table

PACKED_END_ID = 1
FILED_END_ID = 2
PAGE_RULES = [
    url_filter.Rule("allow", "com/"),
    url_filter.Rule("block", "example.com/en/"),
    url_filter.Rule("allow", "www.example.com/en/"),
    url_filter.Rule("block", "net/es/"),
    url_filter.Rule("block", "net/fr/"),
]
#: Every row whose id this number divides is a search query.
QUERY_STEP = 50
NEIGHBOURS = 5


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer file, in `folder` or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its key as text; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences: each piece's place in its document and in its sequence."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), PACKED_END_ID)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compact token files, and return what the files hold."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), FILED_END_ID, path
    )
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids by a multilingual vocabulary, and of the bytes they decode to."""
    docs = read_table(spark, folder, "documents")
    return byte_pairs.encode_and_decode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the compression verdict of every document."""
    return compression.compression_quality(read_table(spark, folder, "documents"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from fitting."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", (fold("doc_id", 5) == 0).alias("held_out"))
    model = language.fit(docs.where("not held_out"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return language.predict_language(docs.drop("lang"), model).drop("text", "fit")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the fixed patterns, their digest, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.fit_ratios(docs))
    return found.select(
        "doc_id",
        *[secret_scan.span_count("base_spans", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.span_text("base_spans"), 256).alias("base_sha256"),
        secret_scan.span_text("secret_spans").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, named by its smallest id."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.judge_pages(read_table(spark, folder, "pages"), PAGE_RULES)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The best-scoring other vectors for every fiftieth embedding, exactly."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % QUERY_STEP == 0, NEIGHBOURS)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of them is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 3) == 1).alias("held_out"))
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    weights = toxicity.fit(toxicity.labelled_sample(docs, labels.where(fold("doc_id", 3) != 1)))
    return toxicity.score_toxicity(docs, weights).drop("text")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses of every document: named by phrases, and by notices copied into the text."""
    found = license_scan.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    starts, named = F.col("phrases.start"), F.col("phrases.label")
    copied = F.filter("notices", lambda notice: notice["whole"])["label"]
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        license_scan.labels_of(named).alias("base_labels"),
        license_scan.labels_of(named, copied).alias("labels"),
        F.coalesce(F.array_max(F.col("notices.share")), F.lit(0.0)).alias("score"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened components, one row each, with how well the whitening worked."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    fitted = whitening.fit_whitening(vectors)
    shares = F.array(*[F.lit(float(share)) for share in fitted.explained]) if fitted else F.array().cast("array<double>")
    rows = whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count if fitted else 0).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(vectors, fitted)).alias("identity_error"),
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as 16 codebook numbers, with its error and that of all embeddings with its label."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = written(vector_codes.encode_vectors(vectors, books), "vector-codes")
    keys = {"no_label": F.col("label").isNull(), "label": F.coalesce("label", F.lit(0))}
    coded = coded.withColumns(keys)
    errors = coded.groupBy(*keys).agg(F.sum("error").alias("label_error"))
    found = lookup_join(coded, errors, list(keys), "left", salt_by=["vec_id"])
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
