"""Queries that run each operator with production parameters on full tables stored as ``<name>.parquet`` in a folder."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, sha2

from viewlake.llm.decontamination import find_leaks, flag_contaminated
from viewlake.llm.embedding_dedup import find_near_duplicate_vectors
from viewlake.llm.html_text import extract_main_text
from viewlake.llm.jaccard_join import find_similarity_classes
from viewlake.llm.language_model import score_documents, train_model
from viewlake.llm.line_dedup import remove_repeated_lines
from viewlake.llm.packing import SEQUENCE_TOKENS, pack_documents
from viewlake.llm.pre_tokens import resolve_tokenizer_path
from viewlake.llm.substring_dedup import remove_repeated_passages
from viewlake.llm.token_counts import count_tokens
from viewlake.llm.toxicity import classify_toxicity
from viewlake.sources.tables import table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(table_path(folder, table))


def statement(name: str) -> str:
    """Load the brute-force DuckDB reference SQL for the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_piece_checksums(pieces_df: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    docs_df = read(spark, folder, "documents")
    return with_piece_checksums(
        pack_documents(
            docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
        )
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    is_held_out = in_fold(0, 5)
    scores_df = classify_toxicity(
        read(spark, folder, "documents"),
        read(spark, folder, "labels").filter(~is_held_out),
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def repeated_passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages and hash the remaining text."""
    deduped_df = remove_repeated_passages(read(spark, folder, "documents"))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model, holding out one seventh of the corpus from training."""
    docs_df = read(spark, folder, "documents")
    is_held_out = in_fold(2, 7)
    scores_df = score_documents(docs_df, train_model(docs_df.filter(~is_held_out)))
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item."""
    docs_df = read(spark, folder, "documents")
    return flag_contaminated(
        docs_df, find_leaks(docs_df, read(spark, folder, "benchmark"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read(spark, folder, "pages"))


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove three-line passages that appeared earlier in the corpus from each document."""
    deduped_df = remove_repeated_lines(
        read(spark, folder, "documents").select("doc_id", "text")
    )
    n_removed = array_size("removed_lines").cast("bigint").alias("n_removed")
    return deduped_df.select("document.doc_id", "n_lines", n_removed, "text")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by linking pairs whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_similarity_classes(
        read(spark, folder, "documents"), shingle_words=3, threshold=0.9
    ).drop("doc_key")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings by linking pairs with the same label and a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(read(spark, folder, "embeddings"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the sequence length."""
    counts_df = count_tokens(
        read(spark, folder, "documents"), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)
