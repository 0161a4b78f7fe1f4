"""Queries that run each corpus operator on a directory of tables with production settings.

The queries return counts and digests instead of texts, so that two runs can be compared cheaply.
Where a result is expressible in SQL, a ``*_SQL`` constant holds the equivalent DuckDB query.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    map_from_arrays,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from hoopmill.llm import (
    decontamination,
    filter_audit,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    personal_data,
    prefix_trie,
    quality,
    secret_scan,
    sharding,
    substring_dedup,
    tokenizing,
    vector_search,
)
from hoopmill.llm.expressions import format_spans
from hoopmill.llm.tables import read_corpus_table

SHARDS = 24
BOILERPLATE_MIN_DOCUMENTS = 10
TOKENIZER_FILE = "word_bpe_49k.json"
QUERY_ID_INTERVAL = 20
FILTER_LETTERS = "ABCDE"


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards of nearly equal byte size."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    docs = read_corpus_table(spark, data_dir).withColumn("text_crc32", checksum)
    return sharding.assign_shards(docs, SHARDS, group_by="text").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, keys and tokens in each document."""
    docs = read_corpus_table(spark, data_dir)
    detections = secret_scan.scan_secrets(docs, secret_scan.fit_tagger_on_corpus(docs))
    return _build_span_report(
        detections, list(secret_scan.RULES), secret_scan.LEARNED_KIND
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans: emails, IPs, card and phone numbers, and similar ids."""
    detections = personal_data.find_personal_data(read_corpus_table(spark, data_dir))
    return _build_span_report(
        detections, list(personal_data.RULE_PATTERNS), personal_data.LEARNED_KIND
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated, by which benchmark items, and their overlap."""
    docs = read_corpus_table(spark, data_dir)
    items = decontamination.as_completion_items(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    leaks = decontamination.find_leaks(docs, items)
    leak_details = sort_array(collect_list(struct(*leaks.columns[1:])))
    n_items = coalesce(array_size("leaks"), lit(0)).cast("bigint")
    return (
        docs.select("doc_id")
        .join(
            leaks.groupBy("doc_id").agg(leak_details.alias("leaks")), "doc_id", "left"
        )
        .select(
            "doc_id",
            (n_items > 0).alias("contaminated"),
            n_items.alias("n_items"),
            "leaks",
        )
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents and summarize each document's remaining text."""
    cleaned = line_dedup.dedup_lines(
        read_corpus_table(spark, data_dir),
        min_documents=BOILERPLATE_MIN_DOCUMENTS,
        keep_first=False,
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


BOILERPLATE_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
judged AS (
    SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS gone
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT gone), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 85% 4-word shingle Jaccard similarity."""
    settings = jaccard_join.JoinSettings(shingle_words=4, min_percent=85)
    return jaccard_join.similarity_groups(read_corpus_table(spark, data_dir), settings)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of repeated substrings of 400+ bytes and summarize each remaining text.

    A passage of over 50 words can be shorter than 400 bytes, so ``shares_passage`` also flags
    documents that share such a passage with another document.
    """
    settings = substring_dedup.SubstringDedupSettings(
        min_bytes=400, keep_first=False, passage_words=51
    )
    cleaned = substring_dedup.remove_repeated_substrings(
        read_corpus_table(spark, data_dir), settings
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "shares_passage",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes its language's thresholds."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality.evaluate_quality(docs, labels)
    return results.select("doc_id", *count_columns, "base_failed", "kept", "worst_rule")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized document chunks into 2048-token sequences and return each chunk's position."""
    docs = read_corpus_table(spark, data_dir)
    settings = packing.PackSettings(2048, end_id=0)
    tokenizer_file = tokenizing.tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    chunks = tokenizing.tokenize_into_chunks(
        docs, tokenizer_file, settings.capacity, settings.end_id
    )
    chunk_checksums = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(chunk_checksums, settings)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit_language_model(docs.filter(~is_held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def prefix_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return every prefix trie node with a digest of the conversation ids that end there."""
    nodes, ends = prefix_trie.build_trie(turns, conversations)
    return nodes.join(
        prefix_trie.compute_terminal_digests(ends), "node_id", "left"
    ).select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        col("saved_length").alias("saved_tokens"),
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth id.

    ``sample_recall`` is the index's recall of the true neighbours, measured when it was fitted.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_INTERVAL == 0)
    settings = vector_search.SearchSettings(k=20)
    hash_tables = vector_search.fit_hash_tables(embeddings, queries, settings)
    neighbours = vector_search.nearest_neighbours(
        embeddings, queries, hash_tables, settings
    )
    return neighbours.withColumn("sample_recall", lit(hash_tables.recall))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what each step removes in all 120 orderings of the five filters."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    letter_by_filter = map_from_arrays(
        lit([*filter_audit.TEXT_FILTERS]), lit([*FILTER_LETTERS])
    )
    encoded_order = array_join(
        transform("filter_order", lambda name: letter_by_filter[name]), ""
    )
    return filter_audit.audit_documents(docs, labels).withColumn(
        "filter_order", encoded_order
    )


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter
    FROM orders, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT doc_id, part, concat(
        CASE WHEN len(words) < 100 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed
    FROM texts),
kinds AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS n_good,
           count(*) FILTER (toxic = 1) AS n_toxic
    FROM judged LEFT JOIN labels USING (doc_id) GROUP BY ALL),
applied AS (
    SELECT *, length(regexp_extract(filter_order, '^[^_' || failed || ']*')) + 1 AS removed_at
    FROM kinds, steps),
counted AS (
    SELECT part, filter_order, step, letter,
           sum(n * (removed_at > step)::INT)::BIGINT AS kept,
           sum(n * (removed_at = step)::INT)::BIGINT AS removed,
           sum(n * (removed_at < step AND contains(failed, letter))::INT)::BIGINT AS redundant,
           sum(n * (failed = letter)::INT)::BIGINT AS unique_fails,
           sum(n_good * (removed_at = step)::INT)::BIGINT AS good_lost,
           sum(n_toxic * (removed_at = step)::INT)::BIGINT AS toxic_lost
    FROM applied GROUP BY part, filter_order, step, letter)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""


def _build_span_report(
    detections: DataFrame, rule_kinds: Sequence[str], learned_kind: str
) -> DataFrame:
    """Return per-kind counts and a digest of the rule-based spans, plus all spans as a string."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("rule_spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    kinds = [*rule_kinds, learned_kind]
    return detections.select(
        "doc_id",
        *map(count_spans, rule_kinds),
        sha2(format_spans(col("rule_spans"), kinds), 256).alias("base_sha256"),
        format_spans(concat("rule_spans", "learned_spans"), kinds).alias("spans"),
    )
