"""The training-data jobs over the tables of one folder: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.llm import (decontamination, embedding_whitening, language_id, license_scan, main_text, mixing,
                            near_copies, personal_data, repeated_passages, secrets, target_sampling, vector_search)
from lakeledger.sources.tables import read_table


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, as spans."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, as spans."""
    return personal_data.personal_data_report(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language_id.language_report(read_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return repeated_passages.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the overlap."""
    return decontamination.find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document is in."""
    return near_copies.group_near_copies(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.search(vectors, vectors.where("vec_id % 20 = 0"))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on its first four principal components, scaled to variance one."""
    return embedding_whitening.whiten(read_table(spark, folder, "embeddings"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of the documents that are most like the benchmark texts, with every document's weight."""
    return target_sampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names."""
    return license_scan.find_licenses(read_table(spark, folder, "documents"))
