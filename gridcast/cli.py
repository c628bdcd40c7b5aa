"""Command-line interface: ``python -m gridcast <command> --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridcast import session
from gridcast.functions.text import format_fixed_point
from gridcast.jobs import (
    end_to_end,
    features,
    lap_files,
    laps,
    modelling,
    reports,
    standings,
)
from gridcast.models import backtests, importance
from gridcast.models.ensembles import TREES, build_standard_ensembles
from gridcast.plans import lap_feed, matrix, scoring
from gridcast.plans.features import FeatureSources, feature_table, preview_features
from gridcast.plans.standings_feed import CHAMPIONSHIPS, KINDS
from gridcast.queries.catalog import QUERIES
from gridcast.queries.features import training_matrix
from gridcast.racing import (
    COMPARED_LIMITS,
    DEFAULT_HOLDOUT,
    DEFAULT_SEASONS,
    QUICK_LAP_PERCENT,
    SESSION_TYPES,
)
from gridcast.scratch import materialize
from gridcast.sources.inputs import Inputs
from gridcast.streaming.catalog import STREAMS
from gridcast.warehouse import TABLE_SCHEMAS, Warehouse

Command = Callable[..., None]

# Maps each command parameter to its CLI flag and argparse settings.
_OPTIONS = {
    "inputs": (
        "--input",
        {"required": True, "metavar": "FOLDER", "help": "folder of input tables"},
    ),
    "warehouse": (
        "--output",
        {"required": True, "metavar": "FOLDER", "help": "warehouse folder"},
    ),
    "seasons": (
        "--seasons",
        {
            "type": int,
            "nargs": "+",
            "default": DEFAULT_SEASONS,
            "help": "seasons to load",
        },
    ),
    "season": ("--season", {"type": int, "required": True}),
    "percent": (
        "--percent",
        {
            "type": int,
            "default": QUICK_LAP_PERCENT,
            "help": "quick-lap limit of a lap load",
        },
    ),
    "limits": (
        "--limits",
        {"type": int, "nargs": "+", "default": COMPARED_LIMITS, "metavar": "PERCENT"},
    ),
    "holdout": (
        "--holdout",
        {
            "type": int,
            "default": DEFAULT_HOLDOUT,
            "help": "first season not trained on",
        },
    ),
    "trees": ("--trees", {"type": int, "default": TREES, "help": "trees per model"}),
    "exclude": (
        "--exclude",
        {"nargs": "+", "default": (), "choices": matrix.FEATURES, "metavar": "FEATURE"},
    ),
    "run_id": (
        "--run-id",
        {"required": True, "help": "give the same name again to resume a stopped run"},
    ),
    "kinds": ("--kinds", {"nargs": "+", "choices": KINDS, "default": KINDS}),
    "keep_incomplete": (
        "--keep-incomplete",
        {"action": "store_true", "help": "keep debuts and unfinished weekends"},
    ),
    "stream_name": ("--name", {"required": True, "choices": STREAMS}),
    "every": (
        "--every",
        {
            "metavar": "INTERVAL",
            "help": "keep running at this pace, such as '1 minute'",
        },
    ),
    "max_files": (
        "--max-files",
        {"type": int, "help": "the most input files per batch"},
    ),
    "query_name": (
        "--name",
        {"required": True, "choices": QUERIES, "metavar": "QUERY"},
    ),
    "table": (
        "--table",
        {"required": True, "choices": TABLE_SCHEMAS, "metavar": "TABLE"},
    ),
    "save_to": (
        "--save-to",
        {"metavar": "FOLDER", "help": "write the result to this new Parquet folder"},
    ),
}


def load_laps(
    inputs: Inputs, warehouse: Warehouse, seasons: Sequence[int], percent: int
) -> None:
    """Overwrite the lap table from the feeds, and count the skipped sessions by reason."""
    laps.load_laps(inputs, warehouse, seasons, percent)
    _show_status_counts(warehouse.table("skipped_sessions").read())


def compare_limits(
    inputs: Inputs, limits: Sequence[int], seasons: Sequence[int]
) -> None:
    """Show what the lap load would keep and drop under each quick-lap limit."""
    impact = lap_feed.compute_limit_impact(*inputs.tables(*laps.FEEDS), limits, seasons)
    impact.orderBy("session_type", "limit_pct").show(len(limits) * len(SESSION_TYPES))


def load_standings(
    inputs: Inputs, warehouse: Warehouse, seasons: Sequence[int], kinds: Sequence[str]
) -> None:
    """Overwrite the standings from the feed, and count the skipped rounds by reason."""
    for championship in CHAMPIONSHIPS:
        if championship.kind in kinds:
            standings.load_standings(inputs, warehouse, championship, seasons)
            _show_status_counts(warehouse.table(championship.skipped_table).read())


def upsert_standings(
    inputs: Inputs, warehouse: Warehouse, seasons: Sequence[int]
) -> None:
    """Upsert new and amended rounds into both standings tables."""
    for championship in CHAMPIONSHIPS:
        standings.upsert_standings(inputs, warehouse, championship, seasons)


def load_files(inputs: Inputs, warehouse: Warehouse) -> None:
    """Load the landed lap files, quarantine corrupt sessions, and count the files by status."""
    _show_status_counts(lap_files.load_lap_files(inputs.table("lap_files"), warehouse))


def backfill(
    inputs: Inputs, warehouse: Warehouse, seasons: Sequence[int], percent: int
) -> None:
    """Backfill missing sessions from the landed lap files, refresh the features, and show weekends with added laps."""
    lap_files.backfill_sessions(inputs, warehouse, seasons, percent).filter(
        "added_laps > 0"
    ).show(truncate=False)
    _show_status_counts(warehouse.table("skipped_file_sessions").read())


def build_features(inputs: Inputs, warehouse: Warehouse, keep_incomplete: bool) -> None:
    """Build the feature table from stored laps, standings and lookups, and show its first five rows."""
    table = warehouse.table("features")
    table.replace(
        feature_table(FeatureSources.read(inputs), keep_incomplete=keep_incomplete)
    )
    preview_features(table.read()).show(truncate=False)


def backtest(inputs: Inputs, holdout: int, trees: int, exclude: Sequence[str]) -> None:
    """Train the four models on the seasons before the holdout, and rank them by holdout hit rate."""
    matrix_df = materialize(
        training_matrix(inputs.spark, inputs.folder, holdout), "matrix"
    )
    feature_cols = [name for name in matrix.FEATURES if name not in exclude]
    backtests.compare_models(
        matrix_df, build_standard_ensembles(trees), feature_cols
    ).show(truncate=False)


def train(warehouse: Warehouse, holdout: int, trees: int) -> None:
    """Train the four models on the warehouse's features, save them, and show their top feature importances."""
    bundle = modelling.train_models(
        warehouse.table("features").read(),
        warehouse,
        build_standard_ensembles(trees),
        holdout,
    )
    top_features = importance.top_features(
        importance.gain_importances(warehouse.spark, bundle.models)
    )
    formatted = top_features.withColumn(
        "importance", format_fixed_point("importance", 4)
    ).orderBy("model_name", "place")
    formatted.show(formatted.count(), truncate=False)


def score(warehouse: Warehouse, holdout: int) -> None:
    """Score the warehouse's features with the saved models, and write their picks and reports."""
    modelling.score_features(warehouse.table("features").read(), warehouse, holdout)
    modelling.pick_poles(warehouse, holdout)
    _publish_reports(modelling.read_labelled_predictions(warehouse, holdout), warehouse)


def report(inputs: Inputs, warehouse: Warehouse, holdout: int, trees: int) -> None:
    """Train the four models from the stored tables, and write their scorecard, pole report and hit matrix."""
    _show_reports(
        modelling.train_and_report(inputs, warehouse, holdout, trees), warehouse
    )


def pole_chances(
    inputs: Inputs, warehouse: Warehouse, holdout: int, trees: int
) -> None:
    """Estimate each driver's pole probability before qualifying, and show the log loss against a uniform baseline."""
    modelling.estimate_pole_probabilities(inputs, warehouse, holdout, trees).show()


def evaluate_forecasts(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the scorecard, pole report and hit matrix for forecasts from external models."""
    _publish_reports(
        scoring.get_external_predictions(*inputs.tables("model_scores", "raw_laps")),
        warehouse,
    )


def stream(
    stream_name: str,
    inputs: Inputs,
    warehouse: Warehouse,
    every: str | None,
    max_files: int | None,
    seasons: Sequence[int],
    percent: int,
) -> None:
    """Run a stream from its last checkpoint, until it has caught up or, with --every, until it is stopped.

    --seasons and --percent apply only to the raw_laps stream.
    """
    options = (
        {"seasons": seasons, "percent": percent} if stream_name == "raw_laps" else {}
    )
    STREAMS[stream_name](
        Inputs(inputs.spark, inputs.folder, max_files), warehouse, every, **options
    ).awaitTermination()


def query(query_name: str, inputs: Inputs, save_to: str | None) -> None:
    """Run a predefined query, and show its first rows or save the full result."""
    result = QUERIES[query_name](inputs.spark, inputs.folder)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=False)


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact the small files created by appends to a table. Not safe with concurrent writers."""
    warehouse.table(table).compact()


def list_queries() -> None:
    """List the predefined queries."""
    for name, function in QUERIES.items():
        print(f"{name:32}{_get_docstring_summary(function)}")


COMMANDS: dict[str, Command] = {
    "run": end_to_end.feeds_to_pole_picks,
    "feeds-to-features": end_to_end.feeds_to_features,
    "load-laps": load_laps,
    "compare-limits": compare_limits,
    "load-by-season": laps.load_by_season,
    "append-sessions": laps.append_new_sessions,
    "upsert-sessions": laps.upsert_sessions,
    "reload-season": laps.reload_season,
    "load-standings": load_standings,
    "upsert-standings": upsert_standings,
    "load-files": load_files,
    "backfill": backfill,
    "import-history": features.import_history,
    "features": build_features,
    "refresh-features": features.refresh_features,
    "backtest": backtest,
    "train": train,
    "score": score,
    "report": report,
    "pole-chances": pole_chances,
    "evaluate-forecasts": evaluate_forecasts,
    "stream": stream,
    "compact": compact,
    "query": query,
    "list-queries": list_queries,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    command = COMMANDS[arguments.pop("command")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridcast").setLevel(logging.INFO)
    for name, storage_cls in (("inputs", Inputs), ("warehouse", Warehouse)):
        if name in arguments:
            spark = SparkSession.getActiveSession() or session.builder().getOrCreate()
            arguments[name] = storage_cls(spark, arguments[name])
    command(**arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridcast", description="Qualifying forecasts for motor racing on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=inspect.getdoc(command),
        )
        for parameter in inspect.signature(command).parameters:
            flag, option_kwargs = _OPTIONS[parameter]
            subparser.add_argument(flag, dest=parameter, **option_kwargs)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    """Return the first sentence of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0].split(". ")[0].rstrip(".")


def _show_status_counts(report_df: DataFrame) -> None:
    report_df.groupBy("status").count().orderBy("status").show()


def _publish_reports(predictions: DataFrame, warehouse: Warehouse) -> None:
    scorecard, _ = reports.publish_all(predictions, warehouse)
    _show_reports(scorecard, warehouse)


def _show_reports(scorecard: DataFrame, warehouse: Warehouse) -> None:
    print(
        *(row.line for row in reports.format_scorecard(scorecard).collect()), sep="\n"
    )
    for name in ("scorecard", "poles", "hits"):
        print(f"Wrote {warehouse.reports(name).latest()}")
