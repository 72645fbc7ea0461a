"""Multi-round sentiment classifier training, with model selection by validation loss."""

import logging
import math
from dataclasses import replace
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.arrays import constant
from patronkit.models.sentiment import NetworkSettings, SentimentModel
from patronkit.operators.sampling import in_split
from patronkit.plans.messages.training import NETWORK, split_corpus, split_losses
from patronkit.runtime import materialize, store
from patronkit.sources.history import History
from patronkit.sources.lexicon import Lexicon

log = logging.getLogger(__name__)

ROUNDS = 4
# Split the iteration budget across rounds so that the total roughly matches a single fit.
ROUND_NETWORK = replace(
    NETWORK, max_iterations=math.ceil(NETWORK.max_iterations / ROUNDS)
)


def run_training_rounds(
    messages_df: DataFrame,
    lexicon: Lexicon,
    output_dir: str,
    num_rounds: int = ROUNDS,
    settings: NetworkSettings = ROUND_NETWORK,
) -> DataFrame:
    """Build a corpus from the messages and run ``train_and_save_best`` on it."""
    corpus_df = split_corpus(messages_df, lexicon, settings.seed)
    return train_and_save_best(corpus_df, output_dir, num_rounds, settings)


def train_and_save_best(
    corpus_df: DataFrame, output_dir: str, num_rounds: int, settings: NetworkSettings
) -> DataFrame:
    """Train in rounds and return per-round message scores with ``split_loss`` and ``is_best``.

    Losses are written to ``output_dir/losses`` after each round so that long runs can be
    monitored. The model with the lowest validation loss (the earliest on a tie) is saved to
    ``output_dir/model``. Validation labels are used only for model selection, and test labels
    only for reporting.
    """
    if num_rounds < 1:
        raise ValueError("training takes at least one round")
    loss_history = History(corpus_df.sparkSession, f"{output_dir}/losses", "round_no")
    train_df = corpus_df.filter(in_split("train"))
    models = SentimentModel.train_in_rounds(train_df, "shuffle_pos", "clean", settings)

    encoded_df, round_dfs, candidates = None, [], []
    for round_no, model in enumerate(islice(models, num_rounds), start=1):
        encoded_df = (
            materialize(model.encode(corpus_df, "clean"))
            if encoded_df is None
            else encoded_df
        )
        scored_df = model.score_encoded(encoded_df)
        scored_df = store(
            scored_df.select(
                "shuffle_pos", "message_id", "split_name", "label", "score"
            )
        )
        loss_history.write(split_losses(scored_df), round_no)
        losses = dict(
            loss_history.read([round_no]).select("split_name", "log_loss").collect()
        )
        log.info("losses after round %d: %s", round_no, losses)

        split_loss = constant(losses, "map<string, double>")[F.col("split_name")].alias(
            "split_loss"
        )
        round_dfs.append(
            scored_df.select(F.lit(round_no).alias("round_no"), "*", split_loss)
        )
        candidates.append((losses.get("validation", math.inf), round_no, model))

    _, best_round, best_model = min(candidates)
    best_model.save(f"{output_dir}/model")
    return reduce(DataFrame.union, round_dfs).withColumn(
        "is_best", F.col("round_no") == best_round
    )
