"""From raw documents to an encoded training corpus.

Each stage takes the documents that the one before it kept:

1. language: rejects texts in none of the corpus's languages;
2. near copies: keeps one document of each group;
3. personal data: replaces it with surrogates;
4. mixing: serves the sources by weight, some documents more than once;
5. encoding: token ids, with digests of what they decode to.

A stage is a function of (spark, docs, folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm import byte_bpe, language_evidence, parity_join, source_mixing, surrogates
from linkrank.llm.tables import documents, stored


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Texts that Python gets at once where batches don't matter for the result's
# cost; encoding shares words within a batch and keeps the session's setting.
TEXTS_AT_ONCE = 1_000


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    spark.conf.set(BATCH_SETTING, TEXTS_AT_ONCE)
    return language_evidence.known_language(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    spark.conf.set(BATCH_SETTING, TEXTS_AT_ONCE)
    return parity_join.keep_one_of_each(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return surrogates.replace_personal_data(docs, surrogates.surrogate_key(spark)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return source_mixing.mixed_corpus(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    spark.conf.unset(BATCH_SETTING)
    encoded = byte_bpe.encode_documents(docs, byte_bpe.default_rank_file())
    return byte_bpe.token_digests(encoded, "ids")


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written to the shared
    checkpoint folder and read again by the next."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
