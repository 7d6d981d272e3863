"""Reports that read stored lake tables, so trips are staged once and reused by every report."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cablake.models import (
    anomalies,
    clusters,
    evaluation,
    forecast,
    monitoring,
    pricing,
    robust,
    tips,
    upfront,
)
from cablake.plans import (
    analyst,
    demand,
    fares,
    history,
    places,
    raw_quality,
    requests,
    sketches,
    trip_quality,
    zone_traffic,
)
from cablake.session import sized_shuffle_partitions
from cablake.sources.lake import Lake
from cablake.sources.storage import Location
from cablake.sources.tables import read_table, replace_table, get_input_bytes

# Loads one of a plan's inputs from the lake.
Source = Callable[[Lake], object]


class Report:
    """A query plan and the lake sources that supply its inputs.

    A ``wide`` plan shuffles roughly one row per trip; other plans shuffle only aggregates.
    """

    def __init__(
        self, plan: Callable[..., DataFrame], *sources: Source, wide: bool = False
    ):
        self._plan = plan
        self._arguments = sources
        self.wide = wide

    def __call__(self, lake: Lake) -> DataFrame:
        return self._plan(*(source(lake) for source in self._arguments))

    def shuffled_bytes(self, lake: Lake) -> int:
        """Estimate shuffle size from a wide plan's input size on disk. Return 0 for other plans."""

        def get_source_bytes(source: Source) -> int:
            is_report = isinstance(source, Report)
            return (
                source.shuffled_bytes(lake)
                if is_report
                else get_input_bytes(source(lake))
            )

        return sum(map(get_source_bytes, self._arguments)) if self.wide else 0


def _read_raw(lake: Lake) -> DataFrame:
    return lake.raw.read()


def _read_staged(lake: Lake) -> DataFrame:
    return lake.staging.read()


def _list_staged_months(lake: Lake) -> list[str]:
    return lake.staging.months()


def _build_date_spine(lake: Lake) -> DataFrame:
    return demand.dates_spanning(lake.spark, _list_staged_months(lake))


def _models(lake: Lake) -> DataFrame:
    return lake.models.read()


def _read_route_sketches(lake: Lake) -> DataFrame:
    return lake.route_sketches.read()


def _get_models_location(lake: Lake) -> Location:
    return lake.mllib_models


def _incoming_source(table: str) -> Source:
    return lambda lake: read_table(lake.spark, lake.incoming.uri, table)


_zones = _incoming_source("city_zones")
_stands = _incoming_source("cab_stands")
_requests = _incoming_source("fare_requests")
_zone_trips = _incoming_source("zone_trips")
_quotes = Report(pricing.quote_as_of_request, _requests, _models)
_matches = Report(requests.match_to_trips, _requests, _read_staged, wide=True)

REPORTS: dict[str, Report] = {
    "row-balance": Report(raw_quality.row_balance, _read_raw, wide=True),
    "column-profile": Report(raw_quality.column_profile, _read_raw, wide=True),
    "fault-counts": Report(trip_quality.fault_counts, _read_staged),
    "total-mismatches": Report(trip_quality.total_mismatches, _read_staged),
    "resends": Report(trip_quality.resends, _read_staged, wide=True),
    "swapped-ends": Report(trip_quality.swapped_ends, _read_staged, _zones),
    "arrival-delays": Report(trip_quality.arrival_delays, _read_staged),
    "vendor-silences": Report(trip_quality.longest_silences, _read_staged, wide=True),
    "unique-trips": Report(history.unique_trips, _read_staged, wide=True),
    "zone-layout": Report(history.to_zone_layout, _read_staged, _zones),
    "yearly": Report(analyst.yearly_measures, _read_staged),
    "calendar-rollup": Report(analyst.rollup_by_calendar, _read_staged),
    "week-profile": Report(demand.week_profile, _read_staged),
    "daily-trend": Report(demand.trend, _read_staged, _build_date_spine),
    "unusual-demand": Report(demand.unusual_bins, _read_staged, _build_date_spine),
    "daily-peaks": Report(demand.daily_peaks, _read_staged, wide=True),
    "payment-mix": Report(fares.payment_mix, _read_staged),
    "fare-percentiles": Report(fares.percentiles_by_distance, _read_staged),
    "price-index": Report(fares.price_index, _read_staged),
    "dearest-trips": Report(fares.dearest_trips, _read_staged),
    "quantiles": Report(sketches.quantile_estimates, _read_staged),
    "distinct-routes": Report(sketches.route_counts, _read_route_sketches),
    "cell-balance": Report(places.cell_balance, _read_staged),
    "top-destinations": Report(places.top_destinations, _read_staged),
    "zone-measures": Report(places.zone_measures, _read_staged, _zones),
    "stand-usage": Report(places.stand_usage, _read_staged, _stands),
    "frequent-spots": Report(places.frequent_spots, _read_staged),
    "hotspots": Report(places.hotspots, _read_staged),
    "borough-flows": Report(
        zone_traffic.flows_between_boroughs, _zone_trips, _zones, wide=True
    ),
    "overcharges": Report(zone_traffic.overcharges, _zone_trips, wide=True),
    "travel-times": Report(zone_traffic.travel_times, _zone_trips, _zones, wide=True),
    "request-matches": _matches,
    "quote-accuracy": Report(
        evaluation.quotes_against_rides, _quotes, _matches, wide=True
    ),
    "backtest": Report(evaluation.backtest, _read_staged, _models),
    "residuals": Report(evaluation.residuals_by_segment, _read_staged, _models),
    "penalty-tuning": Report(evaluation.cross_validate, _read_staged),
    "robust-fit": Report(robust.huber_fit, _read_staged),
    "correlations": Report(monitoring.correlations, _read_staged),
    "drift": Report(monitoring.monthly_drift, _read_staged, wide=True),
    "upfront-fares": Report(
        upfront.held_out_quotes, _read_staged, _get_models_location
    ),
    "tip-likelihood": Report(
        tips.held_out_probabilities, _read_staged, _get_models_location
    ),
    "demand-areas": Report(clusters.demand_areas, _read_staged),
    "demand-forecast": Report(
        forecast.latest_month_forecast, _read_staged, _list_staged_months
    ),
    "anomalies": Report(anomalies.score_trips, _read_staged),
}


def publish_report(lake: Lake, name: str) -> DataFrame:
    """Compute the named report, overwrite its previous output and return the stored table."""
    report = REPORTS[name]
    with sized_shuffle_partitions(lake.spark, report.shuffled_bytes(lake)):
        return replace_table(lake.reports / name, report(lake))
