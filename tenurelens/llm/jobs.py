"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.llm.decontaminate import find_benchmark_passages
from tenurelens.llm.langid import fit_language_model, identify_language
from tenurelens.llm.mixing import mix_sources
from tenurelens.llm.neardup import link_near_duplicates
from tenurelens.llm.packing import pack_documents
from tenurelens.llm.pii import find_personal_data
from tenurelens.llm.quality import fit_quality_model, quality_score
from tenurelens.llm.tables import fold, read_table
from tenurelens.llm.topk import all_finite, top_k
from tenurelens.llm.urlfilter import judge_urls
from tenurelens.llm.warc import read_warc, write_warc
from tenurelens.session import checkpointed, fresh_run_dir

#: (host, path, verdict) of the crawl's rules.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
GOOD_QUALITY = 0.7


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that sources follow the square root of their size, in random order."""
    return mix_sources(read_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    return link_near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).drop("url")


def archived_pages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every page to WARC archives, read them back, and list what each record holds.

    The archives go to ``target``, by default a new folder in the shared
    one. Sizes and digests are those of the full payload, also for revisits.
    """
    target = target or fresh_run_dir(spark, "warc")
    pages = read_table(spark, folder, "pages")
    write_warc(pages.select("page_id", "url", F.encode("html", "UTF-8").alias("payload")), target)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")

    found = checkpointed(
        read_warc(spark, target).select(
            page("record_id").alias("page_id"), "record_id", "record_type", "refers_to",
            F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        )
    )
    revisits = found.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    responses = found.where("record_type = 'response'")
    targets = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("payload_bytes"), F.max("payload_digest").alias("payload_digest")
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(*columns[:-1], F.lit(None).cast("long").alias("refers_to")).unionByName(
        revisits.join(targets, "refers_to", "left").withColumn("refers_to", page("refers_to")).select(*columns)
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of the fixed kinds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs).withColumn("base", F.filter("spans", lambda s: s["kind"] != "id"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)))
    model = fit_language_model(docs.where("not held_out"))
    found = docs.withColumn("found", identify_language(F.col("text"), spark, model))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    net = fit_quality_model(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), spark, net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by inner product for every fiftieth one, in steps of 1/256.

    Vectors with null or non-finite parts are left out before the rounding, which would turn those into numbers.
    """
    vectors = read_table(spark, folder, "embeddings").where(all_finite(F.col("embedding"))).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double")).alias("vector"),
    )
    return top_k(vectors, F.col("id") % 50 == 0).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 2048 ids: where each piece lies, with a checksum."""
    pieces = pack_documents(read_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
