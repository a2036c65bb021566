"""Pipeline from raw documents to a sequence packing plan: filter, deduplicate, pseudonymise and pack.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except the last
preserve the input schema. Null text is treated as non-toxic, equal to the empty string, and one token long.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import exact_dedup, pii, queries, simhash, toxicity
from martwright.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher, using a lexicon fitted on the corpus labels."""
    return toxicity.drop_toxic(docs, queries.fit_corpus_lexicon(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise PII and update ``n_chars``, since replacing a date can change the text length."""
    text_df = docs.select(F.struct("*").alias("row"), "text")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.col("row.n_chars") + F.expr("nvl(length(text) - length(row.text), 0)"),
        )
    return (
        pii.pseudonymise(text_df, queries.get_pseudonym_key(spark))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 1,024 tokens."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", hide_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in shared scratch storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
