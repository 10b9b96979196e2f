"""Jobs over a folder of tables: each applies one text operator to a whole table.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    alignment, bpe, fertility, fingerprints, jaccard_join, language, mixing, nearest, quality, sampling, secrets, toxicity, url_filter, vector_codes,
)
from tidemark.llm.url_filter import Rule

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def _fold(folds: int, doc_id: str = "doc_id") -> Column:
    """A stable fold of each document, null for a null id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def _held_out(folds: int, fold: int) -> Column:
    return F.coalesce(_fold(folds) == fold, F.lit(False)).alias("held_out")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, vocabulary measures and the verdict of every document."""
    judged = fertility.judge_quality(_table(spark, folder, "documents", "doc_id", "text"))
    base = ("doc_id", *fertility.TextFacts._fields, "base_failed", "kept")
    return judged.select(*base, *(c for c in judged.columns if c not in base))


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents", "doc_id", "text", "lang")
    model = language.train_language_model(docs.where(_fold(5) != 0))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(5, 0), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from every document."""
    taken = mixing.mix_sources(_table(spark, folder, "documents", "doc_id", "text", "source"))
    each = F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), each.alias("row")
    ).drop("row")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents", "doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.KNOWN),
        F.sha2(secrets.spans_text(known), 256).alias("base_sha256"),
        secrets.spans_text(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them."""
    measured = quality.kept_statistics(_table(spark, folder, "documents", "doc_id", "text"))
    labels = _table(spark, folder, "labels", "doc_id", "quality").where(_fold(3) != 1)
    model = quality.fit_discriminant(measured.join(labels, "doc_id"), "quality")
    scored = quality.score_quality(measured, model)
    return scored.select("doc_id", _held_out(3, 1), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_model(docs: DataFrame, spark: SparkSession, folder: str, per_label: int = 1500) -> toxicity.ToxicityModel:
    """The network, trained on about ``per_label`` documents of each label outside the held-out fold."""
    labels = _table(spark, folder, "labels", "doc_id", "toxic").where(_fold(5) != 0)
    return toxicity.train_toxicity_model(sampling.sample_by_id(docs.select("doc_id", "text"), labels, "toxic", per_label))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, spark, folder), score="score")
    return scored.select("doc_id", _held_out(5, 0), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rule, or else by the reputation of its host."""
    judged = url_filter.filter_urls(_table(spark, folder, "pages", "page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_at_least")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the token ids and decoded text of every document."""
    encoded = bpe.encode_documents(_table(spark, folder, "documents", "doc_id", "text"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited one, and how alike they are."""
    compared = fingerprints.edited_fingerprints(_table(spark, folder, "documents", "doc_id", "text"))
    return compared.select(
        "doc_id",
        "n_chars",
        F.lower(F.hex("edited_sha256")).alias("edited_sha256"),
        fingerprints.fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprints.fingerprint_text(F.col("edited")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents", "doc_id", "text"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, their errors, and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(_table(spark, folder, "embeddings", "vec_id", "embedding", "label"))
    digest = F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256")
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return alignment.align_tokenizers(_table(spark, folder, "documents", "doc_id", "text"))


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of each one whose id is divisible by ``every``."""
    vectors = _table(spark, folder, "embeddings", "vec_id", "embedding")
    return nearest.nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0))
