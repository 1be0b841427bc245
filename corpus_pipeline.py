"""Pipeline that turns raw documents into packed training sequences. Part of ``viewlake.llm``.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. Every stage
except the last returns documents with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, length, when

from viewlake.llm.decontamination import drop_contaminated
from viewlake.llm.jaccard_join import drop_near_duplicates
from viewlake.llm.line_dedup import remove_repeated_lines
from viewlake.llm.packing import pack_documents
from viewlake.llm.pre_tokens import resolve_tokenizer_path
from viewlake.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER, read
from viewlake.llm.tasks import materialize
from viewlake.llm.toxicity import drop_toxic


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, learned from the ``labels`` table."""
    return drop_toxic(docs, read(spark, sf_dir, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line passages, recompute ``n_chars``, and drop documents that become blank."""
    is_changed = array_size("removed_lines") > 0
    updated_doc = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    deduped_df = remove_repeated_lines(docs).filter(
        ~is_changed | col("text").rlike(r"\S")
    )
    return deduped_df.select(
        when(is_changed, updated_doc).otherwise(col("document")).alias("kept")
    ).select("kept.*")


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each segment with its token IDs and their CRC32."""
    segments_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet in shared storage."""
    docs = read(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
