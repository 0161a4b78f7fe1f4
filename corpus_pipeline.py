"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
but the last preserve the input columns. Edge-case rows are handled as documented by each operator,
and empty input yields empty output in every stage. Every stage reads the full text, breaks ties by
lowest id, and passes extra columns through unchanged, except that the last stage drops them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from hoopmill.llm import decontamination, jaccard_join, language_id, line_dedup, packing
from hoopmill.llm.queries import BOILERPLATE_MIN_DOCUMENTS, TOKENIZER_FILE
from hoopmill.llm.tables import read_corpus_table
from hoopmill.llm.tokenizing import tokenizer_path
from hoopmill.runtime import Scratch, SessionConfOverride, materialize

# About fifty words. Removing fewer characters than this indicates boilerplate, not a duplicate.
COPIED_CHARACTERS = 300


def _small_arrow_batches(spark: SparkSession) -> SessionConfOverride:
    """Limit Arrow batches sent to Python workers to 2 MB. This does not affect results.

    Each batch is copied several times off-heap, and the operators process 1 MB blocks anyway.
    After a few stages the JVM heap reaches its maximum size, leaving little off-heap memory.
    """
    return SessionConfOverride(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", "2m"
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, using a model fit on ``sf_dir``."""
    with _small_arrow_batches(spark):
        model = language_id.fit_language_model(read_corpus_table(spark, sf_dir))
        return language_id.drop_unidentified(docs, model)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by ten or more documents, and recompute ``n_chars``.

    The first occurrence is kept, so one copy of a heavily duplicated text remains. A document is
    dropped if it loses all its words, or over half of its text and at least ``COPIED_CHARACTERS``.
    Otherwise a near-duplicate would be reduced to its edited lines, and the next stage could no
    longer detect it.
    """
    row_struct = struct("*").dropFields("text").alias("row")
    original_length = length("text").alias("before")
    input_df = docs.select("doc_id", "text", row_struct, original_length)
    removed_chars = col("before") - length("text")
    is_mostly_removed = (removed_chars >= COPIED_CHARACTERS) & (
        2 * removed_chars > col("before")
    )
    return (
        line_dedup.dedup_lines(
            input_df, min_documents=BOILERPLATE_MIN_DOCUMENTS, keep_first=True
        )
        .filter(
            (col("n_dropped") == 0) | (col("text").rlike(r"\S") & ~is_mostly_removed)
        )
        .select("row.*", "text")
        .withColumn("n_chars", length("text").cast("bigint"))
        .to(docs.schema.toNullable())
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% Jaccard similarity, 5-word shingles)."""
    settings = jaccard_join.JoinSettings(shingle_words=5, min_percent=80)
    with _small_arrow_batches(spark):
        return jaccard_join.drop_near_duplicates(docs, settings)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    benchmark_items = decontamination.as_completion_items(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    with _small_arrow_batches(spark):
        return decontamination.drop_contaminated(docs, benchmark_items)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 2048-token sequences. Return each chunk's token ids and position."""
    with _small_arrow_batches(spark):
        packed_df = packing.pack_documents(docs, tokenizer_path(TOKENIZER_FILE))
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    df = read_corpus_table(spark, sf_dir)
    *earlier_stages, last_stage = (stage for _, stage in STAGES)
    with Scratch(spark) as scratch:
        for stage in earlier_stages:
            df = scratch.table(stage(spark, df, sf_dir))
        return materialize(last_stage(spark, df, sf_dir))
