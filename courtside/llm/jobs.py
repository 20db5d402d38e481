"""Runnable corpus jobs: each takes a session and a folder of landed tables.

A folder holds one Parquet table per name; ``documents`` has the columns
``doc_id, text, lang, source, n_chars`` and ``benchmark`` has ``item_id, text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import bloom_lm, bpe, centroids, decontamination, line_templates, personal_data, piece_counts, quality_rules, secret_scan, simhash, substring_dedup, token_alignment, token_store


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most 4 differing bits."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded texts."""
    coded = bpe.encode_decode(_table(spark, folder, "documents"), bpe.default_tokenizer())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to a keyed store and read every document back by key."""
    docs = _table(spark, folder, "documents")
    manifest = token_store.write_store(docs, bpe.default_tokenizer(), token_store.new_folder(spark), end_id=2)
    return token_store.read_store(manifest, docs.schema["doc_id"].dataType.simpleString())


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match word pieces of every document."""
    return piece_counts.count_pieces(_table(spark, folder, "documents"), bpe.default_tokenizer())


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-word overlap of every document with the benchmark items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_ids").cast("long").alias("n_near_items"))


def line_frequency_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of all documents and whether each passes the quality rules."""
    return quality_rules.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_furniture_words")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the fixed formats' spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    formats = F.concat(*personal_data.FORMATS)
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.FORMATS),
        F.sha2(F.array_join(formats, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(formats, "id"), ",").alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Drop from all documents what lies in a 50-word passage that an earlier document has too."""
    kept = substring_dedup.drop_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def recurring_line_templates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines whose template stands in 20 or more otherwise different ones."""
    return line_templates.drop_recurring_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines_dropped", "text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; those whose key's checksum leaves 2 modulo 7 are held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = bloom_lm.score(docs, bloom_lm.train(docs, ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """K-means of all embedding vectors: 16 clusters, 3 rounds, with a digest of each vector's centroid."""
    found = centroids.cluster(_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level and a SentencePiece tokenizer over all documents."""
    return token_alignment.align_corpus(_table(spark, folder, "documents"), bpe.default_tokenizer("byte_bpe_50k.json"),
                                        bpe.default_tokenizer("piece_bpe_32k.model"))[1]


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts, a digest of the fixed forms' spans, and all spans."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["finish"])), ",")

    return found.select(
        "doc_id", *(F.size(F.filter("strong", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.STRONG),
        F.sha2(listed(F.col("strong")).cast("binary"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("strong", "linked"))).alias("spans"))
