"""Convert conversation turns into training examples with loss on assistant responses only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.llm.graph import join_group_aggregate
from patronkit.llm.packing import instruction_examples
from patronkit.operators.ordering import with_position

LOSS_ROLE = "assistant"
TURNS_PER_EXAMPLE = 256


def conversation_examples(
    turns: DataFrame,
    tokenizer_json: str,
    end_id: int,
    turns_per_example: int = TURNS_PER_EXAMPLE,
) -> DataFrame:
    """Build ``token_ids`` and ``loss_mask`` per ``example``, a struct of ``conv_id`` and ``part``.

    Each turn is encoded as its ``role``, a newline, its full ``text`` and ``end_id``. Only the text
    and end token of assistant turns contribute to the loss. Conversations longer than
    ``turns_per_example`` are split into parts, so no task has to hold an unbounded one in memory.

    Turns are ordered by ``turn``, role and text, with nulls first; duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    sort_keys = ["conv_id", "turn", "role", "text"]
    indexed = with_position(turns.select(*sort_keys), sort_keys, "place")
    # Wrap the id in a struct to make the join key null-safe.
    indexed = indexed.withColumn("key", F.struct("conv_id"))
    start_positions = indexed.groupBy("key").agg(F.min("place").alias("opening"))
    part = F.floor((F.col("place") - F.col("opening")) / turns_per_example).alias(
        "part"
    )
    pairs = join_group_aggregate(indexed, start_positions, "key").select(
        F.struct("conv_id", part).alias("example"),
        "place",
        F.col("role").eqNullSafe(LOSS_ROLE).alias("is_learned"),
        F.concat(F.coalesce("role", F.lit("")), F.lit("\n")).alias("prompt"),
        F.col("text").alias("response"),
    )

    def concat_turns(field: str) -> Column:
        return F.aggregate(
            F.col("turns")[field], F.lit(b""), lambda acc, x: F.concat(acc, x)
        )

    zero_mask = F.rpad(F.lit(b""), F.length("loss_mask"), F.lit(b"\0"))
    mask = (
        F.when(F.col("is_learned"), F.col("loss_mask"))
        .otherwise(zero_mask)
        .alias("loss_mask")
    )
    return (
        instruction_examples(pairs, tokenizer_json, end_id)
        .groupBy("example")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "token_ids", mask))).alias(
                "turns"
            )
        )
        .select(
            "example",
            *(concat_turns(field).alias(field) for field in ("token_ids", "loss_mask"))
        )
    )
