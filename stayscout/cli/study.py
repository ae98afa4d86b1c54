"""Commands for the investment study."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from stayscout.cli.commands import (
    Command,
    CommandRegistry,
    parquet_table_locations,
    positive,
)
from stayscout.jobs import saved_study, zone_study
from stayscout.operators import clustering, dashboard
from stayscout.operators.investment import REPORT_SCHEMA
from stayscout.operators.pulse import PULSE_SCHEMA
from stayscout.sources.reports import read_report
from stayscout.sources.tables import read_as_table

_MODELS = {"linear": zone_study.linear_model, "boosted": zone_study.boosted_model}
_DASHBOARD_VIEWS = {
    "latest": (dashboard.latest_card, PULSE_SCHEMA),
    "history": (dashboard.history, PULSE_SCHEMA),
    "trend": (dashboard.monthly_trend, PULSE_SCHEMA),
    "map": (dashboard.zone_markers, REPORT_SCHEMA),
}


def register(registry: CommandRegistry) -> None:
    """Register the investment study subcommands."""
    study_parser = _add_study_command(registry, "study", _run_study)
    study_parser.add_argument(
        "--model", choices=_MODELS, default="linear", help="the revenue model"
    )
    _add_study_command(registry, "study-markets", _run_study_markets)
    sites_help = "the zone centres, as Parquet; a saved result of 'study' will do"
    _add_market_command(
        registry, "save-study", _save_study, sites=sites_help, study="where it is kept"
    )
    _add_market_command(registry, "rescore", _run_rescore, study="a saved study")

    elbow_parser = registry.add(
        "elbow", _run_elbow, **parquet_table_locations("businesses", "listings")
    )
    default_range = clustering.ELBOW_ZONE_COUNTS
    elbow_parser.add_argument(
        "--first",
        type=positive,
        default=default_range.start,
        help="the least zone count",
    )
    elbow_parser.add_argument(
        "--end", type=positive, default=default_range.stop, help="not included"
    )
    elbow_parser.add_argument(
        "--step", type=positive, default=default_range.step, help="between zone counts"
    )

    dashboard_parser = registry.add(
        "dashboard", _show_dashboard, report="the folder of a written CSV report"
    )
    dashboard_parser.add_argument("view", choices=_DASHBOARD_VIEWS)


def _add_study_command(
    registry: CommandRegistry, name: str, run: Command
) -> ArgumentParser:
    parser = _add_market_command(registry, name, run, output="the report to replace")
    parser.add_argument(
        "--zones", type=positive, default=clustering.ZONE_COUNT, help="per market"
    )
    return parser


def _add_market_command(
    registry: CommandRegistry, name: str, run: Command, **path_options: str
) -> ArgumentParser:
    parser = registry.add(
        name,
        run,
        **parquet_table_locations("businesses", "checkins"),
        listings="the listings table, or as CSV one download or a folder of them",
        **path_options,
    )
    parser.add_argument(
        "--listings-format", choices=("parquet", "csv"), default="parquet"
    )
    return parser


def _read_market_data(spark: SparkSession, args: Namespace) -> zone_study.MarketData:
    return zone_study.MarketData.read(
        spark, args.businesses, args.checkins, args.listings, args.listings_format
    )


def _run_study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster a market into zones and write its investment report."""
    market_data = _read_market_data(spark, args)
    return zone_study.study_zones(
        market_data, args.output, _MODELS[args.model], args.zones
    )


def _run_study_markets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write an investment report for every market in a single run."""
    return zone_study.study_markets(
        _read_market_data(spark, args), args.output, args.zones
    )


def _save_study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit the linear model on the given zones and save it with their status labels."""
    sites_df = read_as_table(spark, args.sites, "zone_sites")
    return saved_study.save_study(_read_market_data(spark, args), sites_df, args.study)


def _run_rescore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score new data with a saved study and report which status labels changed."""
    return saved_study.rescore(spark, args.study, _read_market_data(spark, args))


def _run_elbow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the clustering cost for a range of zone counts."""
    zone_counts = range(args.first, args.end, args.step)
    return zone_study.sweep_zone_counts(
        spark, args.businesses, args.listings, zone_counts
    ).orderBy("k")


def _show_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a view of a saved pulse report, or the map markers for an investment report."""
    build_view, schema = _DASHBOARD_VIEWS[args.view]
    return build_view(read_report(spark, args.report, schema))
