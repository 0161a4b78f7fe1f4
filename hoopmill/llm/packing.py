"""Pack tokenized documents into as few training sequences as possible, without needless splits.

Chunks of equal length are interchangeable, so the whole corpus is a single bin packing problem
over the length histogram, whose size is bounded by the sequence capacity. Bin completion solves it
and yields a plan: packing patterns and how often each is used. Spark then numbers the chunks of
each length, slicing frequent lengths to avoid skew, and that number determines their placement.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from hoopmill.functions.columns import null_to_zero
from hoopmill.llm.bin_completion import Packing, solve_bin_packing
from hoopmill.llm.tables import unique_column_name
from hoopmill.llm.tokenizing import tokenize_into_chunks
from hoopmill.operators.sequences import count_before, with_running_aggregates
from hoopmill.runtime import materialize, create_small_df

_TOKENS_PER_TASK = 2**23
_PLACEMENTS_SCHEMA = (
    "length bigint, places array<struct<first_number: bigint, first_sequence: bigint,"
    " first_offset: bigint, per_sequence: bigint>>"
)


@dataclass(frozen=True)
class PackSettings:
    """Sequence packing settings.

    The search stops after ``search_steps`` steps and uses the best packing found so far. The
    ``spare_sequences`` output column reports its optimality gap.
    """

    capacity: int = 2048
    end_id: int = 0
    search_steps: int = 2_000_000


def pack_documents(
    docs: DataFrame, tokenizer_file: str, settings: PackSettings = PackSettings()
) -> DataFrame:
    """Chunk documents with ``tokenize_into_chunks`` and pack the chunks with ``pack_pieces``.

    Every row is packed, including rows with a null or duplicate id, and a null text is treated as
    empty. Each text, however long, is tokenized in a single task. Chunks of equal length are
    placed in id order. Empty input gives an empty result; other columns are ignored.
    """
    chunks = tokenize_into_chunks(
        docs, tokenizer_file, settings.capacity, settings.end_id
    )
    return pack_pieces(chunks, settings)


def pack_pieces(
    chunks: DataFrame, settings: PackSettings = PackSettings()
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Both start at 0, leave no gaps and are independent of the input partitioning.
    ``spare_sequences``, constant across rows, is the number of sequences above a lower bound; 0
    means the packing is provably optimal.
    """
    row_id_col, rank_col, placement_col = (
        unique_column_name(chunks, name) for name in ("row_no", "number", "place")
    )
    # Duplicate rows differ only by row id. Materialize the ids so they are stable across retries.
    chunks_with_ids = materialize(
        chunks.withColumn(row_id_col, monotonically_increasing_id())
    )
    length_counts = dict(chunks_with_ids.groupBy("length").count().collect())
    packing = solve_bin_packing(length_counts, settings.capacity, settings.search_steps)
    plan = create_small_df(
        chunks.sparkSession, _placements_by_length(packing), _PLACEMENTS_SCHEMA
    )

    order_by = ["doc_id", "piece", row_id_col]
    max_rows_per_task = _TOKENS_PER_TASK / settings.capacity
    ranked = with_running_aggregates(
        chunks_with_ids,
        ["length"],
        order_by,
        max_rows_per_task,
        **{rank_col: count_before()},
    )
    candidate_placements = F.filter(
        placement_col, lambda x: x["first_number"] <= null_to_zero(rank_col)
    )
    placement = col(placement_col)
    relative_rank = null_to_zero(rank_col) - placement["first_number"]
    per_sequence = placement["per_sequence"]
    output_columns = {
        "sequence_id": placement["first_sequence"]
        + floor(relative_rank / per_sequence),
        "offset": placement["first_offset"]
        + relative_rank % per_sequence * col("length"),
        "spare_sequences": lit(packing.fillings.total() - packing.lower_bound).cast(
            "bigint"
        ),
    }
    return (
        ranked.join(broadcast(plan.toDF("length", placement_col)), "length")
        .withColumn(placement_col, element_at(candidate_placements, -1))
        .withColumns(output_columns)
        .select(*dict.fromkeys([*chunks.columns, *output_columns]))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, listing its ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def _placements_by_length(packing: Packing) -> list[dict]:
    """For each chunk length, list the range of chunk ranks assigned to each packing pattern."""
    placements = defaultdict(list)
    n_placed = Counter()
    sequence_id = 0
    for pattern, n_sequences in packing.fillings.items():
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            placements[length].append(
                (n_placed[length], sequence_id, offset, per_sequence)
            )
            n_placed[length] += n_sequences * per_sequence
            offset += length * per_sequence
        sequence_id += n_sequences
    return [
        {"length": length, "places": entries} for length, entries in placements.items()
    ]
