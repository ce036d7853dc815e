"""Training-corpus pipeline: from raw documents to packed token sequences.

Each stage is a function of (spark, docs, base_dir). The result of a stage is
written as Parquet and read again as the next one's ``docs``. All stages but
the last return the columns of ``documents``.

NULL and empty texts pass the filters; stages that compare documents by id
leave rows without an id in place. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_leaks
from tillroll.llm.packing import pack_documents
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.storage import join_measured, use_small_batches, written
from tillroll.llm.substring_dedup import remove_repeats
from tillroll.llm.tokens import default_tokenizer_file
from tillroll.llm.toxicity import lexicon_from_labels, toxicity
from tillroll.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more. The lexicon is
    learned from the labelled documents among ``docs``."""
    use_small_batches(spark)
    lexicon = lexicon_from_labels(docs, read_table(spark, base_dir, "labels"))
    return docs.where(toxicity(F.col("text"), lexicon)["score"] < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the
    smallest id. Rows that share an id are one document, of which one row
    stays; rows without an id stay."""
    use_small_batches(spark)
    groups = written(near_duplicates(docs), "near_duplicates")
    others = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "duplicate_ids")
    repeated = written(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    firsts = join_measured(docs, others, "doc_id", "left_anti")
    if repeated.isEmpty():
        return firsts.select(*docs.columns)
    once = join_measured(firsts, repeated, "doc_id", "left_anti")
    return once.unionByName(join_measured(firsts, repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too; ``n_chars`` follows the text."""
    use_small_batches(spark)
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = written(find_leaks(docs, read_table(spark, base_dir, "benchmark")).select("doc_id").distinct(), "leaking_documents")
    return join_measured(docs, leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents that are left and pack them into sequences."""
    use_small_batches(spark)
    return pack_documents(docs, default_tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_leaked_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), f"corpus_{name}")
    return docs
