"""Command-line interface with a subcommand per scheduled job and one for individual reports."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronkit import plans
from patronkit.functions.randomness import DEFAULT_SEED
from patronkit.locations import Location
from patronkit.models.sentiment import SentimentModel
from patronkit.plans.cross_sell.cohorts import BankTables
from patronkit.plans.cross_sell.follow_up import FollowUp
from patronkit.plans.cross_sell.report import run_monthly_report
from patronkit.plans.cross_sell.settings import CrossSellSettings
from patronkit.plans.loyalty import prediction as loyalty
from patronkit.plans.loyalty import scoring as loyalty_scoring
from patronkit.plans.loyalty.shoppers import read_shopper_csv
from patronkit.plans.messages import corpus, rounds, training
from patronkit.plans.referrals.campaign import Campaign, ReferralTables
from patronkit.plans.referrals.eligibility import build_referral_pairs
from patronkit.plans.referrals.payouts import Ledgers, run_payouts
from patronkit.plans.referrals.segments import run_segment_report
from patronkit.plans.referrals.status import run_status_report
from patronkit.plans.reviews import recommendation
from patronkit.plans.reviews.scoring import RecommendationModel
from patronkit.plans.reviews.text import load_review_csv, read_review_csv
from patronkit.plans.sizing import prediction as sizing
from patronkit.plans.sizing import scoring as size_scoring
from patronkit.plans.sizing.bodies import read_measurement_csv
from patronkit.plans.warehouse import workbook_load
from patronkit.plans.warehouse.extract import AccountExtract
from patronkit.plans.warehouse.segment_history import SegmentHistory
from patronkit.runtime import spread
from patronkit.session import build_session
from patronkit.sources.history import History
from patronkit.sources.jdbc import Database
from patronkit.sources.lexicon import read_lexicon
from patronkit.sources.tables import read_table
from patronkit.streaming import jobs
from patronkit.streaming.feed import Tracking, read_feed

Job = Callable[[SparkSession, Namespace], None]

# Options available to subcommands. Options without a default are required.
_OPTIONS = {
    "data": {"help": "folder of the input tables"},
    "input": {"help": "file or folder to read"},
    "output": {"help": "folder to write to"},
    "model": {"help": "folder of a saved model"},
    "name": {"help": "a report's name, as the README lists them"},
    "url": {"help": "JDBC URL of the database"},
    "run-date": {
        "type": date.fromisoformat,
        "help": "the day of the run, as YYYY-MM-DD",
    },
    "day": {"type": date.fromisoformat, "help": "the date of a snapshot"},
    "first-day": {"type": date.fromisoformat, "help": "start of the period"},
    "last-day": {"type": date.fromisoformat, "help": "end of the period"},
    "text-column": {"default": "tweet", "help": "the column that holds the text"},
    "interval": {"default": None, "help": 'keep running, such as every "30 seconds"'},
    "rounds": {"type": int, "default": rounds.ROUNDS, "help": "rounds of training"},
    "seed": {"type": int, "default": DEFAULT_SEED, "help": "seed of all random draws"},
}

_COMMANDS: list[tuple[Job, Sequence[str], object]] = []


def _command(*options: str, settings: object = None) -> Callable[[Job], Job]:
    """Register a subcommand. ``settings`` is a dataclass, or an instance that supplies defaults."""

    def register(job: Job) -> Job:
        _COMMANDS.append((job, options, settings))
        return job

    return register


def _require_new_output_dir(spark: SparkSession, output_dir: str) -> None:
    """Fail fast on a non-empty output directory, rather than after a long training run."""
    if any(Location(spark, output_dir).find("*")):
        raise SystemExit(f"{output_dir} is not empty; name a new output folder")


@_command("data", "output", settings=CrossSellSettings)
def cross_sell(spark: SparkSession, args: Namespace) -> None:
    """Publish the monthly cross-sell report to history tables and files."""
    run_monthly_report(BankTables.read(spark, args.data), args.settings, args.output)


@_command("input", "data", "output", settings=CrossSellSettings)
def cross_sell_follow_up(spark: SparkSession, args: Namespace) -> None:
    """Ingest a folder's new workbooks, publish the report and add it to the labelled history."""
    follow_up = FollowUp.at(spark, args.output)
    tables = BankTables.read(spark, args.data)
    workbook_load.ingest_drop_folder(
        args.input, tables.customers, tables.snapshots, follow_up.xref
    )
    follow_up.report(tables, args.settings)


@_command("data", "output", "run-date", settings=Campaign)
def referral_payout(spark: SparkSession, args: Namespace) -> None:
    """Add the payouts for the run date to the friend and referrer ledgers."""
    tables = ReferralTables.read(spark, args.data)
    ledgers = Ledgers.at(spark, args.output)
    run_payouts(tables, args.settings, [args.run_date], ledgers)


@_command("data", "output", "run-date", settings=Campaign)
def referral_status(spark: SparkSession, args: Namespace) -> None:
    """Write the referral status report for the run date to its history table."""
    tables = ReferralTables.read(spark, args.data)
    run_status_report(tables, args.settings, args.run_date, args.output)


@_command("data", "output", "run-date", settings=Campaign)
def referral_segments(spark: SparkSession, args: Namespace) -> None:
    """Store new monthly links and segments, and write referrals by segment for the run date."""
    names = "accounts", "bank_customers", "account_xref", "household_snapshots"
    accounts, customers, xref, snapshots = (
        read_table(spark, args.data, name) for name in names
    )
    pairs = build_referral_pairs(accounts, customers, args.settings)
    segment_report = run_segment_report(pairs, xref, snapshots, args.output)
    History(spark, f"{args.output}/reports", "run_date").write(
        segment_report, args.run_date
    )


@_command("data", "output")
def update_segments(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the versioned household segment dimension from new snapshots."""
    snapshots = read_table(spark, args.data, "household_snapshots")
    SegmentHistory.at(spark, args.output).update(snapshots)


@_command("data", "output", "day")
def restate_segments(spark: SparkSession, args: Namespace) -> None:
    """Apply a corrected or late-arriving snapshot to the versioned household segment dimension."""
    snapshots = read_table(spark, args.data, "household_snapshots")
    SegmentHistory.at(spark, args.output).restate(snapshots, args.day)


@_command("input", "data", "output")
def load_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Append a drop folder's new workbooks to the cross-reference history."""
    history = workbook_load.XrefHistory.at(spark, args.output)
    workbook_load.ingest_drop_folder(
        args.input,
        read_table(spark, args.data, "bank_customers"),
        read_table(spark, args.data, "household_snapshots"),
        history,
    )


@_command("url", "run-date", "first-day", "last-day")
def extract_accounts(spark: SparkSession, args: Namespace) -> None:
    """Append a period's open accounts to the history table in the source database."""
    AccountExtract(Database(spark, args.url), args.first_day, args.last_day).append(
        args.run_date
    )


@_command("input", "output", "interval", settings=Tracking)
def store_feed(spark: SparkSession, args: Namespace) -> None:
    """Store the feed's tracked messages in a table."""
    target = jobs.StreamTarget(args.output, args.interval)
    jobs.store_messages(read_feed(spark, args.input), args.settings, target).wait()


@_command("input", "data", "output", "interval", settings=Tracking)
def count_feed(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily sentiment counts for the feed's tracked messages."""
    feed = read_feed(spark, args.input)
    lexicon = read_lexicon(spark, args.data)
    target = jobs.StreamTarget(args.output, args.interval)
    jobs.count_daily_sentiment(feed, args.settings, lexicon, target).wait()


@_command("input", "data", "model", "output", "interval", settings=Tracking)
def score_feed(spark: SparkSession, args: Namespace) -> None:
    """Score the feed's tracked messages with a saved sentiment model."""
    feed = read_feed(spark, args.input)
    lexicon = read_lexicon(spark, args.data)
    model = SentimentModel.load(args.model)
    target = jobs.StreamTarget(args.output, args.interval)
    jobs.score_messages(feed, args.settings, model, lexicon, target).wait()


@_command("data", "output")
def export_messages(spark: SparkSession, args: Namespace) -> None:
    """Export the stored messages as tab-separated files."""
    corpus.export_messages(read_table(spark, args.data, "messages"), args.output)


@_command("input", "data", "output", "seed")
def build_corpus(spark: SparkSession, args: Namespace) -> None:
    """Build a labelled, balanced CSV corpus from a tab-separated message export."""
    messages = corpus.read_export(spark, args.input)
    lexicon = read_lexicon(spark, args.data)
    corpus.write_corpus(corpus.build_corpus(messages, lexicon, args.seed), args.output)


@_command("data", "output", settings=training.NETWORK)
def train_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the sentiment model."""
    _require_new_output_dir(spark, args.output)
    messages = read_table(spark, args.data, "messages")
    lexicon = read_lexicon(spark, args.data)
    training.run_training(messages, lexicon, args.output, args.settings)


@_command("data", "output", "rounds", settings=rounds.ROUND_NETWORK)
def train_sentiment_rounds(spark: SparkSession, args: Namespace) -> None:
    """Train the sentiment model in rounds, record per-round losses and save the best model."""
    _require_new_output_dir(spark, args.output)
    messages = read_table(spark, args.data, "messages")
    lexicon = read_lexicon(spark, args.data)
    rounds.run_training_rounds(
        messages, lexicon, args.output, args.rounds, args.settings
    )


@_command("input", "model", "output", "text-column")
def score_texts(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet table of texts with a saved sentiment model."""
    texts = spark.read.parquet(args.input)
    training.score_texts(texts, args.text_column, args.model).write.parquet(args.output)


@_command("input", "data", "output", settings=recommendation.FOREST)
def predict_recommendation(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate the recommendation model on a review CSV."""
    _require_new_output_dir(spark, args.output)
    reviews = load_review_csv(spark, args.input)
    lexicon = read_lexicon(spark, args.data)
    predictions = recommendation.run_recommendation(
        reviews, lexicon, args.output, args.settings
    )
    predictions.write.parquet(f"{args.output}/predictions")


@_command("input", "data", "output", settings=recommendation.FOREST)
def choose_threshold(spark: SparkSession, args: Namespace) -> None:
    """Train the recommendation model on a review CSV, then tune and evaluate its threshold."""
    _require_new_output_dir(spark, args.output)
    reviews = load_review_csv(spark, args.input)
    lexicon = read_lexicon(spark, args.data)
    predictions = recommendation.run_threshold_choice(
        reviews, lexicon, args.output, args.settings
    )
    predictions.write.parquet(f"{args.output}/predictions")


@_command("input", "data", "model", settings=recommendation.FOREST)
def train_recommendation(spark: SparkSession, args: Namespace) -> None:
    """Fit the recommendation model on a review CSV and save it, resuming any interrupted run."""
    reviews = load_review_csv(spark, args.input)
    lexicon = read_lexicon(spark, args.data)
    recommendation.train_model(reviews, lexicon, args.model, args.settings)


@_command("input", "model", "output")
def score_reviews(spark: SparkSession, args: Namespace) -> None:
    """Score every row of a review CSV with a saved recommendation model."""
    reviews = spread(read_review_csv(spark, args.input))
    RecommendationModel.load(spark, args.model).score(reviews).write.parquet(
        args.output
    )


@_command("input", "output", settings=loyalty.FOREST)
def predict_loyalty(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate the loyalty model on a shopper CSV."""
    _require_new_output_dir(spark, args.output)
    predictions = loyalty.run_prediction(
        read_shopper_csv(spark, args.input), args.output, args.settings
    )
    predictions.write.parquet(f"{args.output}/predictions")


@_command("input", "model", settings=loyalty.FOREST)
def train_loyalty(spark: SparkSession, args: Namespace) -> None:
    """Fit the loyalty model on a shopper CSV and save it, resuming any interrupted run."""
    shoppers = read_shopper_csv(spark, args.input)
    examples = loyalty_scoring.split_examples(shoppers, args.settings.seed)
    loyalty_scoring.fit_loyalty_forest(examples, args.model, args.settings)


@_command("input", "model", "output")
def score_shoppers(spark: SparkSession, args: Namespace) -> None:
    """Score every row of a shopper CSV with a saved loyalty model."""
    shoppers = read_shopper_csv(spark, args.input)
    loyalty_scoring.score_shoppers(shoppers, args.model).write.parquet(args.output)


@_command("input", "model", "output")
def explain_shoppers(spark: SparkSession, args: Namespace) -> None:
    """Compute feature contributions to a saved loyalty model's score for each shopper in a CSV."""
    shoppers = read_shopper_csv(spark, args.input)
    loyalty_scoring.explain_shoppers(shoppers, args.model).write.parquet(args.output)


@_command("input", "output", settings=sizing.FOREST)
def predict_size(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate the shirt size model on a CSV of body measurements."""
    _require_new_output_dir(spark, args.output)
    measurements = read_measurement_csv(spark, args.input)
    predictions = sizing.run_size_prediction(measurements, args.output, args.settings)
    predictions.write.parquet(f"{args.output}/predictions")


@_command("input", "model", "output")
def estimate_chests(spark: SparkSession, args: Namespace) -> None:
    """Predict chest girth for a Parquet table of weights and heights with a saved size model."""
    sizing.estimate_chests(spark.read.parquet(args.input), args.model).write.parquet(
        args.output
    )


@_command("input", "model", settings=sizing.FOREST)
def train_size(spark: SparkSession, args: Namespace) -> None:
    """Fit the size model on a measurement CSV and save it, resuming any interrupted run."""
    examples = sizing.split_examples(
        read_measurement_csv(spark, args.input), args.settings.seed
    )
    sizing.fit_size_forest(examples, args.model, args.settings)


@_command("input", "model", "output")
def recommend_sizes(spark: SparkSession, args: Namespace) -> None:
    """Predict shirt size for a Parquet table of sex, weight and height with a saved size model."""
    people = spark.read.parquet(args.input)
    size_scoring.recommend_sizes(people, args.model).write.parquet(args.output)


@_command("name", "data", "output")
def report(spark: SparkSession, args: Namespace) -> None:
    """Run the named report and write it as Parquet."""
    registry = reports()
    if args.name not in registry:
        raise SystemExit(
            f"no report is called {args.name}; choose from {', '.join(sorted(registry))}"
        )
    registry[args.name](spark, args.data).write.parquet(args.output)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every ``plans.*.queries`` module, keyed by name."""
    packages = [
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}.queries") for name in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _argparse_kwargs(field_type: type) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for a settings field of this type."""
    if typing.get_origin(field_type) is tuple:
        return {**_argparse_kwargs(typing.get_args(field_type)[0]), "nargs": "*"}
    if field_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if field_type is date else field_type}


def _add_settings(parser: argparse.ArgumentParser, settings: object) -> None:
    group = parser.add_argument_group(
        "settings", inspect.getdoc(settings).replace("``", "")
    )
    for field in dataclasses.fields(settings):
        kwargs = {"required": True}
        if hasattr(settings, field.name):
            kwargs = {
                "default": getattr(settings, field.name),
                "help": "default: %(default)s",
            }
        group.add_argument(
            f"--{field.name.replace('_', '-')}",
            **_argparse_kwargs(field.type),
            **kwargs,
        )


def _read_settings(args: Namespace) -> object:
    settings_cls = (
        args.settings if isinstance(args.settings, type) else type(args.settings)
    )
    values = [getattr(args, field.name) for field in dataclasses.fields(settings_cls)]
    return settings_cls(
        *(tuple(value) if isinstance(value, list) else value for value in values)
    )


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, including the selected ``job`` and its ``settings``."""
    parser = argparse.ArgumentParser(prog="patronkit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, options, settings in _COMMANDS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, settings=settings)
        for option in options:
            kwargs = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in kwargs, **kwargs
            )
        if settings:
            _add_settings(subparser, settings)

    args = parser.parse_args(argv)
    if args.settings:
        args.settings = _read_settings(args)
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("patronkit").setLevel(logging.INFO)
    args.job(build_session(), args)
