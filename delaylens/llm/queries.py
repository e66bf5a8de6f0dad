"""The corpus operators applied to a folder of tables, with production settings.

Each function takes a session and the folder that holds ``documents``,
``embeddings``, ``pages``, ``labels`` and ``benchmark`` as ``<table>.parquet``, works on the
whole table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.llm.filter_audit import audit_filters, quality_failures
from delaylens.llm.grid_join import near_duplicate_vectors
from delaylens.llm.minhash import near_duplicate_documents
from delaylens.llm.mixing import mix_documents
from delaylens.llm.neighbours import nearest_neighbours
from delaylens.llm.packing import pack_documents
from delaylens.llm.pseudonyms import pseudonymised
from delaylens.llm.ranked_search import index_documents, search
from delaylens.llm.repeats import remove_repeats
from delaylens.llm.secrets import ACCESS_KEY, ASSIGNED, HEX_RUN, find_secrets
from delaylens.llm.sharding import shard_documents
from delaylens.llm.toxicity import toxicity_scores
from delaylens.llm.url_rules import judge_urls

#: Set ``spark.delaylens.pseudonymKey`` to a secret of your own; this one only keeps runs repeatable.
DEFAULT_KEY = "not-a-secret"
#: The share of tokens that documents of good and of poor quality should have.
QUALITY_WEIGHTS = {"good": 0.85, "poor": 0.15}
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]
TOXIC_FROM = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The vocabulary file for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get("spark.delaylens.pseudonymKey", DEFAULT_KEY)


def quality_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts whose quality was judged, to learn both domains from."""
    judged = labels.select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))
    return docs.select("doc_id", "text").join(judged, "doc_id").select("text", "domain")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of the id, that no model learns from."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1


def personal_data_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms of the same format."""
    return pseudonymised(table(spark, folder, "documents"), pseudonym_key(spark))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding among those with its label and a cosine of 0.98 or more."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def quality_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should appear for good and poor texts to reach their target weights."""
    docs = table(spark, folder, "documents")
    return mix_documents(docs, quality_examples(docs, table(spark, folder, "labels")), QUALITY_WEIGHTS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's token ids in training sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), word_tokenizer())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    score = toxicity_scores(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which rule allows or blocks each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url").select(
        "page_id", "host", "path", F.col("rule"), "verdict")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_documents(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A place for every document in 16 shards of nearly equal size that never part equal texts."""
    placed = shard_documents(table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document after passages of 100 bytes and more seen earlier are removed."""
    return remove_repeats(table(spark, folder, "documents")).drop("kept")


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens, and how many of the common kinds."""
    found = find_secrets(table(spark, folder, "documents"))
    common = [rule.kind for rule in (ASSIGNED, ACCESS_KEY, HEX_RUN)]

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in common],
                        F.sha2(_listed(of(*common)), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order and at every step."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"),
                         quality_failures(F.col("text")), copies="E")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return search(index_documents(table(spark, folder, "documents")), table(spark, folder, "benchmark"))
