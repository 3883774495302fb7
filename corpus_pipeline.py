"""A corpus from raw documents to token files, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm.decontamination import contamination
from marketstar.llm.jaccard import similar_documents
from marketstar.llm.mixing import mixed_documents
from marketstar.llm.quality import passes, rule_ledger
from marketstar.llm.tables import stored_result
from marketstar.llm.token_files import token_file_digests


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return rule_ledger(docs, "text", "quality_ledger").where(passes("v2", "quality_ledger.failed")).drop("quality_ledger")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are similar to each other, keep the one with the smallest id, and of rows that repeat an id one."""

    def kept() -> DataFrame:
        return similar_documents(docs).where("doc_id = component_id").groupBy("doc_id").agg((F.count("*") > 1).alias("repeated"))

    groups = stored_result("kept-documents", kept)
    # Only the texts of repeated ids are brought together; most often there are none.
    once = docs.join(groups.where("not repeated"), "doc_id", "left_semi")
    return once.union(docs.join(groups.where("repeated"), "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a window of a benchmark item."""

    def found() -> DataFrame:
        return contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("n_hit > 0").select("doc_id")

    return docs.join(stored_result("contaminated", found), "doc_id", "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take one and a half times the corpus, shared among the sources by weight."""
    return mixed_documents(docs, [3, 1, 2])


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; one row per document with its place, length and checksum."""
    return token_file_digests(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("similar documents", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each starts from the table the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored_result(name.replace(" ", "-"), stage, spark, docs, sf_dir)
    return docs
