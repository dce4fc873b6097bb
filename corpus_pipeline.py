"""From crawled documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder of
tables) and returns the documents it keeps, with their columns; the last
returns token sequences. ``run`` stores each stage's result in the shared
folder and reads it for the next, so a lost executor costs one stage's work
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.llm.langid import UNDETERMINED, fit_language_model, identify_language
from tenurelens.llm.mixing import mix_sources
from tenurelens.llm.neardup import beside, link_near_duplicates
from tenurelens.llm.packing import pack_documents
from tenurelens.llm.pii import redact_personal_data
from tenurelens.llm.tables import free_name, read_table
from tenurelens.session import checkpointed, fresh_run_dir


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language to the predicted one; those without any letter go.

    Where no document names a language, there is nothing to predict from, and
    the documents keep what they have.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predicted = free_name(docs, "_found")
    found = docs.withColumn(predicted, identify_language(F.col("text"), spark, model)["lang"])
    return found.where(F.col(predicted) != UNDETERMINED).withColumn("lang", F.col(predicted)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicates, the document with the smallest id stays; repeated rows count as one document.

    Among documents that share that id, or have none, a hash of the text decides.
    """
    found = checkpointed(link_near_duplicates(docs))
    stays = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("component_key"))
    gone = found.where(~stays).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_gone_key")
    )
    gone = beside(gone.distinct())
    key = free_name(docs, "_key")
    kept = docs.withColumn(key, F.xxhash64("text"))
    kept = kept.join(gone, kept["doc_id"].eqNullSafe(gone["_id"]) & (kept[key] == gone["_gone_key"]), "left_anti")
    if not found.groupBy("doc_id", "text_key").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", key])
    return kept.select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, like ``[email]``."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents to their sources' target weights, in random order."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 2048 ids. Workers are shared with the other stages, so they remember fewer chunks."""
    return pack_documents(docs, remembered=50_000)


STAGES = [
    ("identify languages", keep_identified),
    ("remove near-duplicates", keep_one_of_each_group),
    ("redact personal data", redact),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    target = fresh_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
