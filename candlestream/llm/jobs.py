"""Named jobs over a folder of Parquet tables (documents, labels, pages), each taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_folder
from . import bestfit_packing, byte_bpe, exact_dedup, html_text, language_id, length_buckets, quality_classifier
from . import quality_rules, simhash_dedup, token_files, vector_clusters
from .components import saved
from .rows import free_name

#: The id that ends every document in token files.
END_ID = 2


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def fold(parts: int, row_id: str = "doc_id") -> Column:
    """A fixed part number of each row, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(row_id).cast("string")), F.lit(parts))


def trusted_ratios(spark: SparkSession, docs: DataFrame, tables_dir: str):
    """N-gram ratios of the documents labelled good against all of ``docs``."""
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1").select(
        F.col("doc_id").alias("good_id")).distinct()
    marked = docs.select("doc_id", "text").join(good.hint("shuffle_hash"), F.col("doc_id") == F.col("good_id"), "left")
    return quality_rules.corpus_ratios(
        marked.select("text", F.col("good_id").isNotNull().alias("trusted")), "text", "trusted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and the likelihood-ratio verdict of every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    ratios = trusted_ratios(spark, docs, tables_dir)
    return quality_rules.quality_verdicts(docs, ratios, keep=["doc_id"]).select("doc_id", "quality.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from two thirds of them."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    profiles = language_id.language_profiles(docs.where(fold(3) != 1))
    found = language_id.with_language(docs.select("doc_id", "text"), profiles, keep=["doc_id"])
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "language.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, with the one that stays."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that near fingerprints link."""
    return simhash_dedup.near_duplicates(documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as sequences in padding-optimal length buckets and token-budget batches."""
    return packed(documents(spark, tables_dir))


def packed(docs: DataFrame) -> DataFrame:
    """Sequences by the number of each text's token ids; ``start`` and ``n_tokens`` count those ids."""
    counted = token_files.token_counts(docs, token_files.read_tokenizer())
    return length_buckets.pack(counted, F.col("n_tokens")).withColumnRenamed("id", "doc_id")


def passing_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules."""
    name = free_name(docs, "quality")
    judged = quality_rules.quality_verdicts(docs, trusted_ratios(spark, docs, tables_dir), result=name)
    return judged.where(F.col(name)["kept"]).drop(name)


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that the labelled rows teach."""
    name = free_name(docs, "language")
    profiles = language_id.language_profiles(docs)
    found = language_id.with_language(docs, profiles, result=name, limits=language_id.distance_limits(docs, profiles))
    return found.where(F.col(name)["lang_pred"] != language_id.UNKNOWN).drop(name)


def numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number unique to each row, and that column's name; written, so that the numbers stay."""
    key = free_name(docs, "row_number")
    path = new_run_folder(spark, "numbered")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def one_of_each(docs: DataFrame, key: str, groups: DataFrame, order: list[Column]) -> DataFrame:
    """The first row of each group by ``order``, then ``doc_id`` with nulls last, then the row's number.

    ``groups`` has the ``id`` (a row's number) and the ``group`` of every row.
    """
    places = docs.select(F.col(key).alias("id"), F.struct(
        *order, F.col("doc_id").isNull(), F.col("doc_id"), F.col(key).alias("first_id")).alias("place"))
    groups = saved(groups)
    firsts = groups.join(places, "id").groupBy("group").agg(F.min("place").alias("place")).select(
        F.col("place.first_id").alias("id"))
    dropped = groups.join(firsts, "id", "left_anti").select(F.col("id").alias(key))
    return docs.join(dropped, key, "left_anti").drop(key)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of rows whose texts are equal but for white space, the one with the most code points."""
    rows, key = numbered(spark, docs)
    found = exact_dedup.exact_duplicates(rows, row_id=key).where("group_size > 1")
    length = F.coalesce(F.length("text"), F.lit(0))
    return one_of_each(rows, key, found.select("id", F.col("keep_id").alias("group")), [-length])


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id."""
    rows, key = numbered(spark, docs)
    found = simhash_dedup.near_duplicates(rows, row_id=key)
    return one_of_each(rows, key, found.select("id", F.col("component_id").alias("group")), [])


def in_length_buckets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as packed sequences."""
    return packed(docs)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents' byte-pair ids, and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks()
    found = byte_bpe.decode(byte_bpe.encode(documents(spark, tables_dir), ranks), ranks)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_files_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' ids to Arrow files and reads back each document's place, length and checksum."""
    folder = new_run_folder(spark, "tokens")
    token_files.write_tokens(documents(spark, tables_dir), folder, token_files.read_tokenizer(), END_ID)
    found = token_files.read_tokens(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is a good one, by the votes of its nearest labelled neighbours."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(F.col("quality").isin(0, 1) & (fold(5) != 0))
    shares = labels.agg(F.avg(1 - F.col("quality")), F.avg("quality")).first()
    sample = quality_classifier.labelled_sample(labels, "doc_id", "quality")
    chosen = (
        docs.join(F.broadcast(sample), F.col("doc_id") == F.col("sample_id"))  # at most NEIGHBOURS_PER_LABEL a label
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").orderBy("doc_id").toArrow()
    )
    near = quality_classifier.fit_neighbours(chosen["text"].to_pylist(), chosen["label"].to_pylist(), tuple(shares))
    found = quality_classifier.with_quality_score(docs, near, keep=["doc_id"])
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "quality.*")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return html_text.with_main_text(pages, keep=["page_id", "url"]).select("page_id", "url", "main.*")


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest centroid of every embedding, with the squared distances summed over its cluster and over all."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    first = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    found, centroids = vector_clusters.clusters(vectors, first)
    digests = F.element_at(F.array(*map(F.lit, ["", *vector_clusters.centroid_digests(centroids)])), F.col("cluster") + 2)
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).scalar()
    return found.join(F.broadcast(sums), "cluster").select(  # one row per centroid
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", total.alias("inertia"),
        digests.alias("centroid_sha256"))


def best_fit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids in as few sequences of 1,024 as best fit finds, one row per piece."""
    folder = new_run_folder(spark, "pieces")
    bestfit_packing.token_pieces(documents(spark, tables_dir), token_files.read_tokenizer(), END_ID).write.parquet(folder)
    pieces = spark.read.parquet(folder).select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return bestfit_packing.best_fit(pieces, ["doc_id", "piece"])
