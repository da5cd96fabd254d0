"""One ready-to-run function per text operator: ``(spark, folder)`` to its result over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from leadforge.llm import (
    credentials,
    decontamination,
    language,
    licences,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality,
    spelling,
    token_counts,
    toxicity,
    whitening,
)
from leadforge.llm.common import documents
from leadforge.session import configure
from leadforge.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    configure(spark)
    return decontamination.contamination_report(documents(spark, folder), read_table(spark, folder, "benchmark"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each raw web page, without the page furniture around it."""
    configure(spark)
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of each document, and whether it is kept given its host's record."""
    configure(spark)
    return quality.judge_quality(documents(spark, folder))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and which one of it stays."""
    configure(spark)
    return near_duplicates.near_duplicate_report(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in each document, and credentials whose parts stand together."""
    configure(spark)
    return credentials.secrets_report(documents(spark, folder))


def tokenizer_file() -> str:
    """The tokenizer whose ids are packed, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in training sequences of 4096 tokens."""
    configure(spark)
    return packing.pack(documents(spark, folder), tokenizer_file())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from a network trained on the labelled ones."""
    configure(spark)
    return language.identify_languages(documents(spark, folder))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be toxic, learned from the labels."""
    configure(spark)
    return toxicity.score_toxicity(documents(spark, folder), read_table(spark, folder, "labels"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document names e-mail and IP addresses, cards, phones and identifiers like them."""
    configure(spark)
    return personal_data.personal_data_report(documents(spark, folder))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Which licence each document is, and which ones its lines grant."""
    configure(spark)
    return licences.find_licences(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and whether that is more than a model's context of 1024."""
    configure(spark)
    return token_counts.count_tokens(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on its table's 16 leading principal components, scaled to variance 1."""
    configure(spark)
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, and of which more frequent word each may be a misspelling."""
    configure(spark)
    return spelling.spelling_variants(documents(spark, folder))
