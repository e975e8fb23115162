"""Chat log repair: detect faulty turns and restore a valid role order at minimum edit cost.

Spark groups turns into blocks, detects faults and applies the edits. The Python UDFs receive only one character per
turn. Most conversations fit in a single block and are shuffled once. Longer ones are split into blocks and repaired in
parallel, after the search in `role_edits` has resolved the state at each boundary from a small per-block cost table.
"""

from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_prepend,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from monthwise.llm import role_edits
from monthwise.llm.corpus import WORD_PATTERN, text_or_empty
from monthwise.llm.shuffles import checkpoint_with_row_ids, salted_join, checkpoint_rows
from monthwise.operators.skew import fits_in_broadcast, get_shuffle_partitions

BLOCK_TURNS, BLOCK_BYTES = 256, 2**25
FAULT_TYPES = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
_STEP_SCHEMA = "array<array<array<long>>>"
_EDITS_SCHEMA = "cost long, audit string, out array<struct<place: int, role: string>>"


def _apply_row_udf(
    func_factory: Callable[[], Callable], return_ddl: str, *columns: str | Column
) -> Column:
    """Apply a row-wise function to small columns as an Arrow UDF. It is recreated per batch, so it may cache results."""
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func_factory(), *(array.to_pylist() for array in arrays))),
            arrow_type,
        )

    return arrow_udf(apply, result_type)(*columns)


def _serialize_steps(steps: list[role_edits.Step]) -> list:
    return [list(costs.items()) for costs in role_edits.compose_steps(steps)]


def _deserialize_steps(steps: list) -> list[role_edits.Step]:
    return [list(map(dict, step)) for step in steps]


def _turn_sort_key() -> Column:
    """Build a sort key for turns. Its size is bounded because Spark samples it to range-partition long conversations."""
    return struct("turn", "role", substring("text", 1, 64), xxhash64("text")).alias(
        "order"
    )


def _annotate_turn(turn: Column, is_duplicate: Column) -> Column:
    """Add the role's `initial` and the first matching `fault` to a turn struct."""
    initial = turn.role.substr(1, 1)
    is_blank = ~turn.text.rlike(WORD_PATTERN)
    is_truncated = ~turn.text.rlike(_SENTENCE_END_PATTERN)
    fault = (
        when(is_blank, "blank")
        .when(is_duplicate, "duplicate")
        .when(is_truncated, "truncated")
    )
    input_fields = (turn[name].alias(name) for name in ("turn", "role", "text"))
    return struct(*input_fields, initial.alias("initial"), fault.alias("fault"))


def _encode_turns() -> Column:
    def encode_turn(turn: Column) -> Column:
        role = when(
            turn.initial.isin(*role_edits.ROLE_INITIALS), turn.initial
        ).otherwise(role_edits.OTHER_ROLE)
        code = when(turn.fault.isNull(), role).when(
            turn.fault == "truncated", upper(role)
        )
        return code.otherwise(role_edits.UNUSABLE)

    return array_join(transform("turns", encode_turn), "")


def _turn_summaries() -> Column:
    """Reduce each turn to its number and role initial, the fields needed to compare adjacent turns."""
    return transform(
        "turns",
        lambda turn: struct(turn.turn.alias("turn"), turn.initial.alias("initial")),
    )


def _with_boundary_states(df: DataFrame) -> DataFrame:
    null_previous = lit(None).cast("struct<turn: long, initial: string>")
    boundary_cols = {
        "entry": lit(role_edits.START),
        "exit": lit(None).cast("int"),
        "previous": null_previous,
    }
    return df.withColumns(boundary_cols)


def _build_unsplit_blocks(df: DataFrame) -> DataFrame:
    """Build one block per conversation. The window and the aggregation share a single shuffle."""
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    flagged_df = df.repartition("conv_id").withColumn("is_repeat", is_duplicate)
    sorted_turns = sort_array(
        collect_list(struct(_turn_sort_key(), "is_repeat", "turn", "role", "text"))
    )
    annotated_turns = transform(
        sorted_turns, lambda turn: _annotate_turn(turn, turn.is_repeat)
    )
    blocks = flagged_df.groupBy("conv_id").agg(annotated_turns.alias("turns"))
    return _with_boundary_states(blocks).withColumns(
        {"part": lit(0).cast("long"), "is_whole": lit(True)}
    )


def _resolve_boundary_states(parts: DataFrame, fan_in: int) -> DataFrame:
    """Compute the `entry` and `exit` states of each `(key, part, step, last)` row, and the `previous` part's `last`.

    If a conversation has too many parts for one task, consecutive parts are merged and resolved recursively first.
    """
    (max_parts,) = parts.groupBy("key").count().agg(F.max("count")).first()
    # Part numbers are not contiguous across range partitions, so merging may never get below two parts per partition.
    fits_in_task = max_parts <= max(fan_in, 2 * get_shuffle_partitions(parts))
    sorted_parts = sort_array(collect_list(struct("part", "step", "last"))).alias(
        "parts"
    )
    if fits_in_task:
        groups = _with_boundary_states(parts.groupBy("key").agg(sorted_parts))
    else:
        groups = parts.groupBy("key", expr(f"part DIV {fan_in}").alias("part")).agg(
            sorted_parts
        )
        composed_step = _apply_row_udf(
            lambda: lambda steps: _serialize_steps(_deserialize_steps(steps)),
            _STEP_SCHEMA,
            "parts.step",
        )
        merged_parts = groups.select(
            "key",
            "part",
            composed_step.alias("step"),
            element_at("parts.last", -1).alias("last"),
        )
        groups = groups.join(
            _resolve_boundary_states(checkpoint_rows(merged_parts), fan_in),
            ["key", "part"],
        )

    def resolve_states(steps: list, entry_state: int, exit_state: int | None) -> list:
        return role_edits.find_best_states(
            _deserialize_steps(steps), entry_state, exit_state
        )

    def get_boundaries(part: Column, index: Column) -> Column:
        previous = when(index == 0, col("previous")).otherwise(
            get("parts", index - 1)["last"]
        )
        entry_state = get("states", index)
        exit_state = get("states", index + 1)
        return struct(
            part.alias("part"),
            entry_state.alias("entry"),
            exit_state.alias("exit"),
            previous.alias("previous"),
        )

    resolved_df = groups.withColumn(
        "states",
        _apply_row_udf(
            lambda: resolve_states, "array<int>", "parts.step", "entry", "exit"
        ),
    )
    return resolved_df.select("key", inline(transform("parts.part", get_boundaries)))


def _split_into_blocks(df: DataFrame, block_turns: int) -> DataFrame:
    """Split each conversation into blocks of at most `span` turns.

    Row ids are assigned before sorting so that even identical rows can be spread across range partitions.
    """
    sort_cols = "key", _turn_sort_key(), "row"
    keyed_df = checkpoint_with_row_ids(
        df.select(struct("conv_id", "span").alias("key"), "turn", "role", "text")
    )
    sorted_df = checkpoint_with_row_ids(
        keyed_df.repartitionByRange(
            get_shuffle_partitions(df), *sort_cols
        ).sortWithinPartitions(*sort_cols)
    )
    block_keys = "key", expr("row DIV key.span").alias("part")

    first_occurrences = sorted_df.groupBy("key", "role", sha2("text", 256)).agg(
        F.min("row").alias("row")
    )
    sorted_turns = sort_array(collect_list(struct("row", "turn", "role", "text")))
    first_row_ids = coalesce("firsts", F.array())
    annotated_turns = transform(
        "turns",
        lambda turn: _annotate_turn(turn, ~array_contains(first_row_ids, turn.row)),
    )
    blocks = checkpoint_rows(
        sorted_df.groupBy(*block_keys)
        .agg(sorted_turns.alias("turns"))
        .join(
            first_occurrences.groupBy(*block_keys).agg(
                collect_list("row").alias("firsts")
            ),
            ["key", "part"],
            "left",
        )
        .select("key", "part", annotated_turns.alias("turns"))
        .withColumn(
            "step",
            _apply_row_udf(
                lambda: lambda codes: _serialize_steps(
                    role_edits.codes_to_steps(codes)
                ),
                _STEP_SCHEMA,
                _encode_turns(),
            ),
        )
        .withColumn("last", element_at(_turn_summaries(), -1))
    )
    resolved_df = blocks.join(
        _resolve_boundary_states(
            blocks.select("key", "part", "step", "last"), block_turns
        ),
        ["key", "part"],
    )
    return resolved_df.select(
        "key.conv_id",
        "turns",
        "entry",
        "exit",
        "previous",
        "part",
        lit(False).alias("is_whole"),
    )


def _find_long_conversations(
    df: DataFrame, block_turns: int, block_bytes: int
) -> DataFrame:
    """Return `(conv_id, span)` for conversations longer than `span`, the number of turns guaranteed to fit in a block."""
    sizes = df.groupBy("conv_id").agg(
        count("*").alias("n_turns"), F.max(octet_length("text")).alias("longest")
    )
    span = expr(
        f"greatest(least({block_bytes} DIV greatest(longest, 1), {block_turns}), 1)"
    )
    return checkpoint_rows(
        sizes.where(col("n_turns") > span).select("conv_id", span.alias("span"))
    )


def _blocks(df: DataFrame, block_turns: int, block_bytes: int) -> DataFrame:
    long_conversations = _find_long_conversations(df, block_turns, block_bytes)
    if long_conversations.isEmpty():
        return _build_unsplit_blocks(df)
    # Wrap the id in a struct to make the join null-safe.
    join_key = struct("conv_id").alias("key")
    keyed_df = df.select("*", join_key)
    lookup_df = long_conversations.select(join_key, "span")
    if fits_in_broadcast(long_conversations):
        joined_df = keyed_df.join(broadcast(lookup_df), "key", "left")
    else:
        joined_df = checkpoint_rows(
            salted_join(checkpoint_with_row_ids(keyed_df), lookup_df, "key", "row")
        )
    short_df = joined_df.where("span IS NULL").select(*df.columns)
    long_df = joined_df.where("span IS NOT NULL")
    return _build_unsplit_blocks(short_df).unionByName(
        _split_into_blocks(long_df, block_turns)
    )


def _sum_over_adjacent_turns(metric: Callable[[Column, Column], Column]) -> Column:
    """Sum `metric(previous, current)` over the turns of a block, treating nulls as 0."""
    values = zip_with(array_prepend("heads", col("previous")), "heads", metric)
    return aggregate(
        values,
        lit(0).cast("long"),
        lambda total, value: total + coalesce(value, lit(0)),
    )


def repair_conversations(
    turns: DataFrame, *, block_turns: int = BLOCK_TURNS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Repair every conversation in a table of `(conv_id, turn, role, text)`. Other columns are ignored.

    Each turn is assigned the first fault that applies: blank, duplicate (same role and text as an earlier turn), or
    truncated (does not end in `.`, `!` or `?`). Blank and duplicate turns are deleted. `role_edits` then finds the
    minimum-cost way to keep, relabel or delete the other turns and to insert empty ones. Roles are compared by initial.

    A conversation of up to `block_turns` turns produces one row, with `is_whole` set. A longer one produces several
    rows; sum their counts and concatenate their audits and turns in ascending `part` order. The columns are `conv_id`,
    `part`, `is_whole`, `n_gaps` (skipped turn numbers), `n_blank`, `n_duplicate`, `n_truncated`, `n_illegal` (invalid
    role transitions), the `cost` and `audit` of the edits, and the repaired `turns` as `(turn, role, text)`. Inserted
    turns have a null turn number.

    A conversation is also split if its turn count times the size of its longest text exceeds `block_bytes`, so no row
    holds more text than that unless it contains a single turn. Neither limit affects the repair itself.

    Turns are ordered by number, nulls first, with ties broken by role and then text (first 64 characters, then hash),
    so a repeated row counts as a duplicate. A null role or text is treated as empty, texts are compared in full
    regardless of length, and all turns with a null `conv_id` form one conversation. Empty input returns no rows.
    """
    if block_turns < 2:
        raise ValueError("block_turns must be at least 2")

    def count_skipped(previous: Column, current: Column) -> Column:
        return greatest(current.turn - previous.turn - 1, lit(0))

    def is_invalid_transition(previous: Column, current: Column) -> Column:
        return (
            ~concat(previous.initial, current.initial).isin(*VALID_ROLE_TRANSITIONS)
        ).cast("long")

    def count_faults(fault_type: str) -> Column:
        return (
            size(F.filter("turns.fault", lambda fault: fault == fault_type))
            .cast("long")
            .alias(f"n_{fault_type}")
        )

    def apply_edit(edit: Column) -> Column:
        turn = get("turns", edit.place)
        role = coalesce(edit.role, turn.role)
        text = coalesce(turn.text, lit(""))
        return struct(turn.turn.alias("turn"), role.alias("role"), text.alias("text"))

    string_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    blocks = _blocks(
        turns.select("conv_id", col("turn").cast("long"), *string_cols),
        block_turns,
        block_bytes,
    )
    edits = _apply_row_udf(
        lambda: cache(role_edits.best_edits),
        _EDITS_SCHEMA,
        _encode_turns(),
        "entry",
        "exit",
    )
    return blocks.withColumns({"heads": _turn_summaries(), "edits": edits}).select(
        "conv_id",
        "part",
        "is_whole",
        _sum_over_adjacent_turns(count_skipped).alias("n_gaps"),
        *map(count_faults, FAULT_TYPES),
        _sum_over_adjacent_turns(is_invalid_transition).alias("n_illegal"),
        "edits.cost",
        "edits.audit",
        transform("edits.out", apply_edit).alias("turns"),
    )
