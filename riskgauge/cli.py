"""Run a job from the command line: ``python -m riskgauge <job> --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from riskgauge.columns import MARKET_FEATURES
from riskgauge.jobs import fitting, market, news, studies
from riskgauge.jobs.daily import run_from_saved_tables, score_saved_files
from riskgauge.jobs.exports import ExportPaths, export_results
from riskgauge.jobs.history import RiskHistory
from riskgauge.jobs.refresh import FeatureStore
from riskgauge.jobs.replay import replay_runs
from riskgauge.models.network import NetworkModel
from riskgauge.models.store import load_model, model_from_trees
from riskgauge.models.subword_network import load_network
from riskgauge.models.tone import ToneModel, load_tone_model
from riskgauge.models.trees import BoostingSettings, RiskModel
from riskgauge.operators.backtest import CRASH_2020, Period
from riskgauge.operators.frames import training_frame
from riskgauge.plans.sentiment import supplied_tone_model
from riskgauge.runtime import materialize, create_small_dataframe
from riskgauge.session import session_builder
from riskgauge.sources.bar_files import NUM_SHARDS, copy_into_shards
from riskgauge.sources.saved import has_saved_table, overwrite_table
from riskgauge.sources.tables import read_table
from riskgauge.streaming.bars import FeatureStream, VerdictStream
from riskgauge.streaming.news import DailySentimentStream, HeadlineStream
from riskgauge.streaming.predictions import VerdictCountStream

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], DataFrame]

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "data": {"help": "folder of the input tables, each named <table>.parquet"},
    "raw": {"help": "folder of raw bar files, each named <symbol>.csv"},
    "shards": {
        "type": int,
        "default": NUM_SHARDS,
        "help": "subfolders for the raw files",
    },
    "landing": {"help": "folder in which new files arrive"},
    "output": {"help": "folder in which the job saves its tables"},
    "results": {"help": "output folder of the daily runs"},
    "name": {"metavar": "MODULE.QUERY", "help": "such as regimes.label_distribution"},
    "features": {"help": "saved feature table"},
    "signals": {"help": "saved table of news signals or of daily sentiment"},
    "columns": {
        "nargs": "+",
        "default": MARKET_FEATURES,
        "help": "the model's features, in order",
    },
    "files": {
        "nargs": "+",
        "help": "a folder of feature files, or SYMBOL=FILE for each",
    },
    "runs": {**_DATE_ARG_KWARGS, "nargs": 2, "help": "the first and the last run date"},
    "model": {"help": "folder of the risk model"},
    "trees": {
        "metavar": "NAME",
        "help": "use this model of the table risk_trees in --data",
    },
    "tone-network": {
        "help": "score headlines with the trained or ONNX network in this folder"
    },
    "tokenizer": {
        "help": "tokenizer.json to use instead of the default one in $TOKENIZER_DIR"
    },
    "tone-model": {"help": "score headlines with the learned model in this folder"},
    "as-of": {
        **_DATE_ARG_KWARGS,
        "default": date.today(),
        "help": "last day of history to load",
    },
    "since": {
        **_DATE_ARG_KWARGS,
        "help": "merge the downloads from this day on; without it, fill a new table",
    },
    "start": {**_DATE_ARG_KWARGS, "help": "first day"},
    "end": {**_DATE_ARG_KWARGS, "help": "first day that is left out"},
    "rounds": {
        "type": int,
        "default": BoostingSettings.rounds,
        "help": "boosting rounds",
    },
    "no-sentiment": {
        "action": "store_true",
        "help": "use the three market features only",
    },
    "retrain": {
        "action": "store_true",
        "help": "fit a new model even if the saved one would do",
    },
    "crisis-backtest": {
        "action": "store_true",
        "help": "also measure lead times in a crisis",
    },
    "crisis-period": {
        **_DATE_ARG_KWARGS,
        "nargs": 2,
        "default": CRASH_2020,
        "help": "its first and last day",
    },
    "format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "of the landed files",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running at this interval, such as '5 minutes'",
    },
    "table": {
        "choices": ["features", "verdicts", "headlines", "sentiment", "counts"],
        "help": "the table to keep current",
    },
}


def market_features(spark: SparkSession, args: Args) -> DataFrame:
    """Compute and save market features from raw bar files, falling back to ingested bars."""
    return market.build_market_features(
        args.raw, args.output, _read_daily_bars(spark, args), args.as_of
    )


def shard_raw(spark: SparkSession, args: Args) -> DataFrame:
    """Shard a flat directory of raw bar files into subdirectories for parallel listing."""
    file_count = copy_into_shards(spark, args.raw, args.output, args.shards)
    return create_small_dataframe(spark, [(file_count,)], "file_count bigint")


def refresh_features(spark: SparkSession, args: Args) -> DataFrame:
    """Run a full load of a feature table, or merge recent downloads into it."""
    store = FeatureStore(spark, args.features)
    if args.since:
        return store.refresh(_read_daily_bars(spark, args), args.since)
    store.fill(_read_daily_bars(spark, args))
    return store.read()


def market_signals(spark: SparkSession, args: Args) -> DataFrame:
    """Save and profile five exploratory signals for a date range."""
    return market.explore_market_signals(
        _read_daily_bars(spark, args), args.start, args.end, args.output
    )


def chart_series(spark: SparkSession, args: Args) -> DataFrame:
    """Save the price and indicator series of a feature table as CSV, ready to chart."""
    return overwrite_table(
        market.chart_series(spark, args.features), args.output, "csv"
    )


def daily_sentiment(spark: SparkSession, args: Args) -> DataFrame:
    """Compute and save daily sentiment from all news responses in the landing directory."""
    return news.build_daily_sentiment(
        spark, args.landing, args.output, _load_tone_model(spark, args)
    )


def sentiment_signals(spark: SparkSession, args: Args) -> DataFrame:
    """Add newly landed news runs to the sentiment history and save the five signals."""
    model = _load_tone_model(spark, args)
    queries_df = _table(spark, args, "news_queries")
    return news.update_sentiment_signals(args.landing, args.output, model, queries_df)


def backfill_signals(spark: SparkSession, args: Args) -> DataFrame:
    """Backfill the five news signals from the full article archive."""
    articles_df = _table(spark, args, "articles")
    queries_df = _table(spark, args, "news_queries")
    return news.backfill_signals(
        articles_df, queries_df, _load_tone_model(spark, args), args.output
    )


def learn_tone(spark: SparkSession, args: Args) -> DataFrame:
    """Train and save a tone classifier on reader labels, then score the holdout headlines."""
    return news.train_tone_classifier(
        _table(spark, args, "headlines"), args.end, args.output
    )


def train_network(spark: SparkSession, args: Args) -> DataFrame:
    """Train and save a text network on reader labels, then save its daily sentiment scores."""
    headlines_df = _table(spark, args, "headlines")
    output_dirs = (args.tone_network, args.output)
    return news.build_network_sentiment(
        headlines_df, args.end, *output_dirs, args.tokenizer
    )


def update_network(spark: SparkSession, args: Args) -> DataFrame:
    """Fine-tune a saved text network on the labels from --start on; keep it if it is better."""
    return news.fine_tune_network(
        _table(spark, args, "headlines"), args.start, args.tone_network
    )


def explain_sentiment(spark: SparkSession, args: Args) -> DataFrame:
    """Save the words that contribute most to each day's sentiment, using a trained text network."""
    headlines_df = _table(spark, args, "headlines")
    return news.explain_daily_sentiment(headlines_df, args.tone_network, args.output)


def train(spark: SparkSession, args: Args) -> DataFrame:
    """Validate, fit, save and evaluate the risk classifier."""
    settings = BoostingSettings(rounds=args.rounds)
    paths = args.features, args.model, args.output
    return studies.train_and_evaluate(spark, *paths, settings, args.columns)


def resume(spark: SparkSession, args: Args) -> DataFrame:
    """Resume boosting from the latest checkpoint up to --rounds in total, and save daily scores."""
    training_df = materialize(_load_training_frame(spark, args), "frame")
    settings = BoostingSettings(args.rounds)
    scored_df = fitting.resume_fit_and_score(
        training_df, args.model, args.columns, settings
    )
    return overwrite_table(scored_df, args.output)


def train_scaled(spark: SparkSession, args: Args) -> DataFrame:
    """Fit and save a scaler and classifier on the days before --end, and save holdout scores."""
    fit_args = args.end, args.model, args.columns, BoostingSettings(args.rounds)
    return overwrite_table(
        fitting.fit_and_score_holdout(_load_training_frame(spark, args), *fit_args),
        args.output,
    )


def score_scaled(spark: SparkSession, args: Args) -> DataFrame:
    """Score a feature table with a saved scaler and classifier."""
    scored_df = fitting.score_saved_features(spark, args.features, args.model)
    return overwrite_table(scored_df, args.output)


def explain(spark: SparkSession, args: Args) -> DataFrame:
    """Save daily attributions and feature importance for a saved model, with or without a scaler."""
    return fitting.explain_saved_model(spark, args.features, args.model, args.output)


def daily_risk(spark: SparkSession, args: Args) -> DataFrame:
    """Compute, explain and save the risk verdict for each instrument."""
    result = run_from_saved_tables(
        spark,
        args.features,
        args.signals,
        _load_model_from_trees(spark, args) or args.model,
        args.output,
        no_sentiment=args.no_sentiment,
        retrain=args.retrain,
        crisis=Period(*args.crisis_period) if args.crisis_backtest else None,
        settings=BoostingSettings(rounds=args.rounds),
    )
    return result.verdicts


def export_history(spark: SparkSession, args: Args) -> DataFrame:
    """Save the risk history as CSV, with one record per instrument and day."""
    return overwrite_table(
        RiskHistory(spark, args.results).records.read(), args.output, "csv"
    )


def export(spark: SparkSession, args: Args) -> DataFrame:
    """Publish features, daily sentiment and the logged risk history as CSV at fixed paths."""
    tables = (
        _table(spark, args, name) for name in ("daily_bars", "headlines", "risk_log")
    )
    row_counts = export_results(
        *tables, _load_tone_model(spark, args), ExportPaths.inside(args.output)
    )
    return create_small_dataframe(
        spark, row_counts.items(), "table_name string, row_count bigint"
    )


def score_files(spark: SparkSession, args: Args) -> DataFrame:
    """Score all days in per-instrument feature files, using a saved daily sentiment file."""
    paths_by_symbol = dict(entry.rsplit("=", 1) for entry in args.files if "=" in entry)
    if len(paths_by_symbol) != len(args.files) > 1:
        raise SystemExit(
            "give --files one folder, or SYMBOL=FILE once for each instrument"
        )
    model = _load_model_from_trees(spark, args) or load_model(spark, args.model)
    scored_df = score_saved_files(
        spark, paths_by_symbol or args.files[0], args.signals, model
    )
    return overwrite_table(scored_df, args.output, "csv")


def replay(spark: SparkSession, args: Args) -> DataFrame:
    """Backfill missed daily runs using the bars and news available as of each run date."""
    tables = (
        _table(spark, args, name)
        for name in ("daily_bars", "headlines", "news_queries")
    )
    model = _load_model_from_trees(spark, args) or load_model(spark, args.model)
    return replay_runs(
        *tables, _load_tone_model(spark, args), model, args.output, *args.runs
    )


def crisis_study(spark: SparkSession, args: Args) -> DataFrame:
    """Fit, evaluate, explain and backtest over a historical date range."""
    bars_df = _read_daily_bars(spark, args)
    settings = BoostingSettings(rounds=args.rounds)
    return studies.run_crisis_study(
        bars_df, args.start, args.end, args.output, settings=settings
    )


def stream(spark: SparkSession, args: Args) -> DataFrame:
    """Run a streaming job that updates a table from a landing directory."""
    if args.table == "verdicts":
        model = _load_model_from_trees(spark, args) or load_model(spark, args.model)
        job = VerdictStream(spark, args.output, model)
    elif args.table == "sentiment":
        job = DailySentimentStream(spark, args.output, _load_tone_model(spark, args))
    elif args.table == "features":
        job = FeatureStream(spark, args.output)
    elif args.table == "headlines":
        job = HeadlineStream(spark, args.output)
    else:
        job = VerdictCountStream(spark, args.output)
    job.start(args.landing, args.format, every=args.every).awaitTermination()
    return job.result()


def query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a predefined query on the input tables, and save it as Parquet if --output is set."""
    module_name, _, query_name = args.name.rpartition(".")
    try:
        query_fn = getattr(
            import_module(f"{__package__}.plans.{module_name}"), query_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise SystemExit(f"there is no query called {args.name}") from None
    result_df = query_fn(spark, args.data)
    return overwrite_table(result_df, args.output) if args.output else result_df


_TONE_OPTIONS = ("tone-network", "tone-model")
_DAILY_OPTIONS = (
    "no-sentiment",
    "retrain",
    "crisis-backtest",
    "crisis-period",
    "rounds",
)
# Each entry is (command, required arguments, optional arguments).
_COMMANDS: list[tuple[Command, Sequence[str], Sequence[str]]] = [
    (market_features, ("data", "raw", "output"), ("as-of",)),
    (shard_raw, ("raw", "output"), ("shards",)),
    (refresh_features, ("data", "features"), ("since",)),
    (market_signals, ("data", "start", "end", "output"), ()),
    (chart_series, ("features", "output"), ()),
    (daily_sentiment, ("landing", "output"), ("data", *_TONE_OPTIONS)),
    (sentiment_signals, ("data", "landing", "output"), _TONE_OPTIONS),
    (backfill_signals, ("data", "output"), _TONE_OPTIONS),
    (learn_tone, ("data", "end", "output"), ()),
    (train_network, ("data", "end", "tone-network", "output"), ("tokenizer",)),
    (update_network, ("data", "start", "tone-network"), ()),
    (explain_sentiment, ("data", "tone-network", "output"), ()),
    (train, ("features", "model", "output"), ("rounds", "columns")),
    (resume, ("features", "model", "output"), ("rounds", "columns")),
    (train_scaled, ("features", "end", "model", "output"), ("rounds", "columns")),
    (score_scaled, ("features", "model", "output"), ()),
    (explain, ("features", "model", "output"), ()),
    (
        daily_risk,
        ("features", "output"),
        ("signals", "model", "trees", "data", *_DAILY_OPTIONS),
    ),
    (export_history, ("results", "output"), ()),
    (export, ("data", "output"), _TONE_OPTIONS),
    (score_files, ("files", "signals", "output"), ("model", "trees", "data")),
    (replay, ("data", "runs", "output"), ("model", "trees", *_TONE_OPTIONS)),
    (crisis_study, ("data", "start", "end", "output"), ("rounds",)),
    (
        stream,
        ("table", "landing", "output"),
        ("format", "every", "data", "model", "trees", *_TONE_OPTIONS),
    ),
    (query, ("name", "data"), ("output",)),
]


def parse_arguments(argv: Sequence[str] | None = None) -> Args:
    """Parse command-line arguments; the result's ``command`` is the selected job's handler."""
    parser = argparse.ArgumentParser(
        prog="riskgauge", description="Daily market-risk jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command, required, optional in _COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its main result."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.command(session_builder().getOrCreate(), args).show(truncate=False)


def _table(spark: SparkSession, args: Args, name: str) -> DataFrame:
    if not args.data:
        raise SystemExit(f"--data is needed for the table {name}")
    return read_table(spark, args.data, name)


def _read_daily_bars(spark: SparkSession, args: Args) -> DataFrame:
    return _table(spark, args, "daily_bars")


def _load_training_frame(spark: SparkSession, args: Args) -> DataFrame:
    return training_frame(
        market.read_features(spark, args.features, args.columns), args.columns
    )


def _load_tone_model(spark: SparkSession, args: Args) -> ToneModel:
    if args.tone_network and has_saved_table(spark, args.tone_network):
        return load_network(spark, args.tone_network)
    if args.tone_network:
        return NetworkModel.from_folder(spark, args.tone_network)
    if args.tone_model:
        return load_tone_model(spark, args.tone_model)
    if not args.data:
        raise SystemExit(
            "give a text model with --tone-network, --tone-model or --data"
        )
    return supplied_tone_model(spark, args.data)


def _load_model_from_trees(spark: SparkSession, args: Args) -> RiskModel | None:
    """Load the model named by --trees, or return None if --model is set instead."""
    if bool(args.trees) == bool(args.model):
        raise SystemExit("give either --model or --trees")
    return (
        model_from_trees(_table(spark, args, "risk_trees"), args.trees)
        if args.trees
        else None
    )
