"""Queries that run each operator with its production parameters on a full table in a corpus folder.

The folder contains the Parquet tables ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``pages`` (page_id, url)
and ``embeddings`` (vec_id, embedding, label). Where an operator returns full texts or token lists, most queries
return their digests instead, which makes runs cheap to compare.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    packing,
    pii,
    shards,
    simhash,
    substring_dedup,
    toxicity,
)
from martwright.llm.tuning import tune_for_text_processing
from martwright.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from martwright.storage.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 2
TRAINING_ORDER_KEY = "epoch-0"
URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)
PSEUDONYM_KEY_SETTING = "spark.martwright.pseudonyms.secret"

_INSECURE_DEFAULT_PSEUDONYM_KEY = "for trials only"
_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Tune the session for text processing and read a Parquet table from the corpus folder."""
    tune_for_text_processing(spark)
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's count of same-label near duplicates, its group, and whether deduplication retains it."""
    return embedding_dedup.group_similar_vectors(
        read_table(spark, folder, "embeddings"), label_column="label"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, its predicted label, and whether it is in the 20% holdout set."""
    documents = read_table(spark, folder, "documents")
    scored = toxicity.score_toxicity(documents, fit_corpus_lexicon(documents, folder))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count, kinds and spans of its PII replacements."""
    pseudonymised = pii.pseudonymise(
        read_table(spark, folder, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymised.select(
        "doc_id", "text", F.size("pii").alias("n_replaced"), "pii"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    round_tripped = bpe.encode_and_decode(
        read_table(spark, folder, "documents"), bpe.BpeTokenizer.load(WORD_TOKENIZER)
    )
    digest_exprs = (
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return round_tripped.selectExpr(
        "doc_id", "length(ids) DIV 4 AS n_tokens", *digest_exprs
    )


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to scratch storage as shuffled token shards, and return an index of their positions."""
    documents = read_table(spark, folder, "documents")
    tokenizer = bpe.BpeTokenizer.load(BYTE_TOKENIZER)
    eos_id = tokenizer.special_ids["<|endoftext|>"]
    return shards.write_shards(
        documents,
        tokenizer,
        eos_id,
        new_scratch_path(spark, "shards"),
        TRAINING_ORDER_KEY,
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document piece after packing into 1,024-token sequences."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document retained from that group."""
    marked = exact_dedup.mark_exact_duplicates(read_table(spark, folder, "documents"))
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans seen in earlier documents, and return total and removed word counts and the remaining text's digest."""
    deduplicated = substring_dedup.remove_duplicate_spans(
        read_table(spark, folder, "documents"), keep_layout=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, applied rule and allow/block verdict. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, folder, "pages"), create_rules_df(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def fit_corpus_lexicon(documents: DataFrame, folder: str) -> toxicity.Lexicon:
    """Fit a toxicity lexicon on the corpus labels, excluding the holdout set."""
    return toxicity.fit_lexicon(
        documents,
        read_table(documents.sparkSession, folder, "labels").filter(~_is_held_out()),
    )


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Tokenize, split and pack documents, replacing each piece's tokens with a checksum before materialisation."""
    pieces = packing.tokenize_into_pieces(
        documents, bpe.BpeTokenizer.load(BYTE_TOKENIZER), PACKING_END_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymisation key from the Spark config. If unset, warn and fall back to an insecure public key."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    _log.warning(
        "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
    )
    return _INSECURE_DEFAULT_PSEUDONYM_KEY


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
