"""One entry point per report or job: ``name(spark, data_dir, **params)``.

Each reads the tables it needs from `data_dir` (one Parquet dataset per
table, named after the table) and returns a DataFrame; jobs that also write
tables say so in their docstring and write under the session's shared folder
(``spark.checkpoint.dir``). Parameters default to the instants used by the
operations reports.

Some jobs take ``warehouse``, the folder of a lasting warehouse: each run continues from what earlier ones stored there. Without it, a run starts
a warehouse of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import (
    approx, audit, clustering, demand, faults, fleet, forecasting, geo, indicators, loader, profiles, quality, ranking,
    rollups, sequences, topic,
)
from stationflow.operators.loader import rejected
from stationflow.operators.ranking import RANKING_COLUMNS
from stationflow.operators.rollups import DAILY_COLUMNS, HOURLY_COLUMNS
from stationflow.plans import cycle, reporting
from stationflow.plans.ingest import (
    QUARANTINE_COLUMNS, RECORD_COORDS, decode_records, ingest, ingest_pages, inserted_by, load_records,
    records_after_offsets,
)
from stationflow.plans.maintenance import replay_messages, rewrite_history, unify_status_in_place
from stationflow.plans.refresh import (
    append_ranking, mark_history_pending, ranking_run, refresh_rollups, write_ranking_history,
)
from stationflow.plans.refresh import refresh_cycle as run_refresh_cycle
from stationflow.plans.warehouse import Warehouse
from stationflow.schemas import LATEST_COLUMNS, SNAPSHOT_COLUMNS
from stationflow.session import ensure_utc, new_run_folder, shared_root
from stationflow.sources.pages import MESSAGE_COLUMNS
from stationflow.sources.pages import collect_station_pages as collect_pages
from stationflow.sources.sinks import append_to_topic, landed_topic, publish_to_files
from stationflow.sources.tables import (
    MESSAGES, SNAPSHOTS, read_messages, read_offsets, read_pages, read_snapshots, table_path,
)
from stationflow.streaming import ingest_stream, monitors
from stationflow.streaming import sources as stream_sources

AS_OF = "2026-04-02 18:00:00"
DAY_START = "2026-04-01 18:05:00"


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_snapshots(spark, data_dir)


# --- indicators ---------------------------------------------------------------

def network_overview(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Live overview of stations reporting in the last 5 minutes."""
    return indicators.network_overview(_snapshots(spark, data_dir), as_of)


def network_overview_timeline(spark: SparkSession, data_dir: str, day_start=DAY_START,
                              count: int = 288) -> DataFrame:
    """The live overview every 5 minutes over one day."""
    return indicators.overview_timeline(_snapshots(spark, data_dir), spark, day_start, count)


def stale_stations(spark: SparkSession, data_dir: str, as_of=AS_OF,
                   threshold_minutes: int = 10) -> DataFrame:
    """Stations whose newest snapshot is older than the freshness threshold."""
    return indicators.stale_stations(_snapshots(spark, data_dir), as_of,
                                     dt.timedelta(minutes=threshold_minutes))


def compute_station_ranking(spark: SparkSession, data_dir: str, as_of=AS_OF,
                            warehouse: str | None = None) -> DataFrame:
    """The 24-hour ranking run at as_of, appended to a ranking history; returns the stored run."""
    wh = _warehouse(spark, data_dir, "ranking", warehouse)
    append_ranking(wh, as_of)
    table = wh.table("ranking")
    if table is None:
        return ranking.station_ranking(wh.history().limit(0), as_of)
    return ranking_run(table, as_of).select(*RANKING_COLUMNS)


def top_saturated_stations(spark: SparkSession, data_dir: str, as_of=AS_OF, n: int = 10) -> DataFrame:
    """The n most saturated stations of the ranking run at as_of."""
    run = ranking.station_ranking(_snapshots(spark, data_dir), as_of)
    return indicators.top_saturated(run, n)


def top_empty_stations(spark: SparkSession, data_dir: str, as_of=AS_OF, n: int = 10) -> DataFrame:
    """The n stations with the fewest bikes on average in the ranking run at as_of."""
    run = ranking.station_ranking(_snapshots(spark, data_dir), as_of)
    return indicators.top_empty(run, n)


def hourly_rebalancing_need(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per hour of the last 24 hours, bikes to move to bring stations into a 20-80% occupancy band."""
    return indicators.hourly_rebalancing_need(_snapshots(spark, data_dir), as_of)


def hourly_network_profile(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Hour-by-hour network curve over the last 24 hours."""
    return indicators.hourly_network_profile(_snapshots(spark, data_dir), as_of)


def bike_type_mix(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Hourly mechanical / electric mix over the last 24 hours."""
    return indicators.bike_type_mix(_snapshots(spark, data_dir), as_of)


def problem_stations(spark: SparkSession, data_dir: str, as_of=AS_OF, n: int = 20) -> DataFrame:
    """Stations most often out of service over the last 7 days."""
    return indicators.problem_stations(_snapshots(spark, data_dir), as_of, n)


def daily_network_trend(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Day-by-day network trend over the last week."""
    return indicators.daily_network_trend(_snapshots(spark, data_dir), as_of)


def weekly_heatmap(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Weekday x hour occupancy heatmap over the last 30 days."""
    return indicators.weekly_heatmap(_snapshots(spark, data_dir), as_of)


def latest_station_state(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Latest state per station rebuilt from the full history and published as the latest-state table."""
    wh = _warehouse(spark, data_dir, "latest-state", warehouse)
    state = loader.latest_from_history(wh.history())
    wh.publish_latest(state)
    stored = wh.latest()
    return (state.limit(0) if stored is None else stored).select(*LATEST_COLUMNS)


def hourly_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup over the whole history (pure)."""
    return rollups.hourly_station_stats(_snapshots(spark, data_dir))


def daily_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rollup over the whole history (pure)."""
    return rollups.daily_station_stats(_snapshots(spark, data_dir))


def ranking_backfill_runs(spark: SparkSession, data_dir: str, day_start=DAY_START,
                          count: int = 288) -> DataFrame:
    """Ranking runs every 5 minutes over one day (pure)."""
    return ranking.ranking_runs(_snapshots(spark, data_dir), day_start,
                                dt.timedelta(minutes=5), count)


# --- sequences ----------------------------------------------------------------

def empty_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes during which a station had no bikes."""
    return sequences.empty_episodes(_snapshots(spark, data_dir))


def saturated_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes during which a station had no free dock."""
    return sequences.saturated_episodes(_snapshots(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of a station's operating status."""
    return sequences.status_transitions(_snapshots(spark, data_dir))


def station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrivals and departures per station."""
    return sequences.station_turnover(_snapshots(spark, data_dir))


def network_flow_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide hourly arrivals and departures."""
    return sequences.network_flow_hourly(_snapshots(spark, data_dir))


def collection_gaps(spark: SparkSession, data_dir: str, threshold_minutes: int = 10) -> DataFrame:
    """Intervals in which a station went unobserved for longer than the threshold."""
    return sequences.collection_gaps(_snapshots(spark, data_dir), dt.timedelta(minutes=threshold_minutes))


def stuck_readings(spark: SparkSession, data_dir: str, min_hours: float = 6) -> DataFrame:
    """Runs of frozen readings lasting at least `min_hours`."""
    return sequences.stuck_readings(_snapshots(spark, data_dir), dt.timedelta(hours=min_hours))


def station_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned history of name, capacity and coordinates per station."""
    return sequences.station_attribute_history(_snapshots(spark, data_dir))


def availability_by_5min(spark: SparkSession, data_dir: str, start="2026-04-02 06:00:00",
                         end="2026-04-02 18:00:00") -> DataFrame:
    """5-minute availability series per station, last reading carried forward."""
    return sequences.availability_grid(_snapshots(spark, data_dir), start, end)


def time_weighted_availability(spark: SparkSession, data_dir: str, max_step_minutes: int = 10) -> DataFrame:
    """Per station and day, time observed empty and saturated (durations between snapshots)."""
    return sequences.time_weighted_availability(_snapshots(spark, data_dir),
                                                dt.timedelta(minutes=max_step_minutes))


# --- profiles and audits --------------------------------------------------------

def occupancy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly distribution of occupancy in tenths."""
    return profiles.occupancy_histogram(_snapshots(spark, data_dir))


def station_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of serviceable snapshots per station."""
    return profiles.station_service_level(_snapshots(spark, data_dir))


def electric_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily electric share of bikes on offer per station."""
    return profiles.electric_share_daily(_snapshots(spark, data_dir))


def station_lifecycle(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """First and last report, active days and current capacity per station."""
    return profiles.station_lifecycle(_snapshots(spark, data_dir), as_of)


def station_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station codes seen under more than one name."""
    return profiles.station_renames(_snapshots(spark, data_dir))


def late_loaded_snapshots(spark: SparkSession, data_dir: str, threshold_minutes: int = 15) -> DataFrame:
    """Load delay per collection day."""
    return profiles.late_loaded_snapshots(_snapshots(spark, data_dir), dt.timedelta(minutes=threshold_minutes))


def cycle_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations reporting per minute against all stations known so far."""
    return profiles.cycle_coverage(_snapshots(spark, data_dir))


def report_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly profile of the age of the stations' own reports."""
    return profiles.report_lag_profile(_snapshots(spark, data_dir))


def count_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day, snapshots whose counts contradict each other."""
    return profiles.count_inconsistencies(_snapshots(spark, data_dir))


def station_hour_heatmap(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per-station weekday x hour occupancy and bikes over 30 days."""
    return profiles.station_hour_heatmap(_snapshots(spark, data_dir), as_of)


def station_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fullest and emptiest hour of day per station."""
    return profiles.station_peak_hours(_snapshots(spark, data_dir))


def daily_top_saturated(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per day, the ten stations with the highest mean occupancy."""
    return profiles.daily_top_saturated(_snapshots(spark, data_dir), n)


def daily_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day moves of each station's daily saturation rank."""
    return profiles.daily_rank_changes(_snapshots(spark, data_dir))


def history_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows breaking a table rule or derivation."""
    return profiles.history_constraint_violations(_snapshots(spark, data_dir))


def occupancy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hours far from the same weekday-and-hour baseline."""
    return profiles.occupancy_anomalies(_snapshots(spark, data_dir))


def rebalancing_pairs(spark: SparkSession, data_dir: str, as_of=AS_OF, radius_m: float = 1500.0) -> DataFrame:
    """Saturated stations paired with nearby empty ones."""
    return geo.rebalancing_pairs(_snapshots(spark, data_dir), as_of, radius_m)


def station_nearest_available(spark: SparkSession, data_dir: str, as_of=AS_OF,
                              radius_m: float = 1000.0) -> DataFrame:
    """Nearest live station with a bike and with a free dock, for each live station."""
    return geo.nearest_available(_snapshots(spark, data_dir), as_of, radius_m)


def rebalancing_plan(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Bikes to move from fuller stations to emptier ones, the shortest ways first."""
    shared_root(spark)
    return fleet.rebalancing_plan(_snapshots(spark, data_dir), as_of)


def overnight_fleet_plan(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Bikes to leave at each station overnight so that the fewest rentals and returns fail by day."""
    shared_root(spark)
    return fleet.overnight_fleet_plan(_snapshots(spark, data_dir), as_of)


def open_station_faults(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Stations that need the maintenance crew now, with each fault and its start."""
    shared_root(spark)
    return faults.open_station_faults(_snapshots(spark, data_dir), as_of)


def unmet_demand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals lost while a station was empty and returns lost while it was full, per day."""
    return demand.unmet_demand(_snapshots(spark, data_dir))


def area_service_level(spark: SparkSession, data_dir: str, radius_m: float = 1000.0) -> DataFrame:
    """How often neither a station nor any within walking distance had a bike, or a free dock, per day."""
    shared_root(spark)
    return demand.area_service_level(_snapshots(spark, data_dir), radius_m)


# --- sketches -------------------------------------------------------------------

def approx_distinct_stations_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stations reporting per hour."""
    return approx.approx_distinct_stations_hourly(_snapshots(spark, data_dir))


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate hourly occupancy percentiles."""
    return approx.approx_occupancy_quantiles(_snapshots(spark, data_dir))


def approx_station_bikes_quantiles(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of bikes per station over 7 days."""
    return approx.approx_station_bikes_quantiles(_snapshots(spark, data_dir), as_of)


def approx_frequent_message_keys(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Stations sending the most topic records."""
    ensure_utc(spark)
    return topic.frequent_message_keys(read_messages(spark, data_dir), support)


# --- topic ----------------------------------------------------------------------

def topic_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, keys and bytes published per minute and partition."""
    ensure_utc(spark)
    return topic.topic_rate_per_minute(read_messages(spark, data_dir))


def rejection_reasons_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected topic records per publish hour and reason."""
    ensure_utc(spark)
    return topic.rejection_reasons_hourly(decode_records(read_messages(spark, data_dir)))


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station messages delivered more than once, and keys re-sent with other values."""
    ensure_utc(spark)
    return topic.duplicate_message_report(read_messages(spark, data_dir))


def page_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, failures, records and stations per landed collection cycle."""
    ensure_utc(spark)
    return topic.page_fetch_audit(read_pages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each consumer group trails the end of each partition."""
    ensure_utc(spark)
    return topic.consumer_lag(read_messages(spark, data_dir), read_offsets(spark, data_dir))


# --- models ---------------------------------------------------------------------

CUTOFF = "2026-03-26 00:00:00"


def station_usage_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Four usage types of stations by their 24-hour occupancy profile."""
    shared_root(spark)
    return clustering.station_usage_clusters(_snapshots(spark, data_dir), k)


def forecast_bikes_next_hour(spark: SparkSession, data_dir: str, cutoff=CUTOFF) -> DataFrame:
    """Bikes one hour ahead per station."""
    return forecasting.forecast_bikes(_snapshots(spark, data_dir), cutoff)


def empty_risk_next_hour(spark: SparkSession, data_dir: str, cutoff=CUTOFF) -> DataFrame:
    """Probability that a station is empty one hour ahead."""
    return forecasting.empty_risk(_snapshots(spark, data_dir), cutoff)


# --- loads ----------------------------------------------------------------------

def _warehouse(spark: SparkSession, data_dir: str, name: str, folder: str | None = None) -> Warehouse:
    ensure_utc(spark)
    return Warehouse(spark, folder or new_run_folder(spark, name), seed_history=table_path(data_dir, SNAPSHOTS))


def _loaded_at():
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record the load rejects, with all its reasons, kept in a quarantine table."""
    wh = _warehouse(spark, data_dir, "quarantine")
    rows = rejected(decode_records(read_messages(spark, data_dir))).select(*QUARANTINE_COLUMNS)
    wh.append("quarantine", rows, keys=RECORD_COORDS)
    return wh.table("quarantine").select(*QUARANTINE_COLUMNS)


def ingest_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """received / inserted / duplicate / rejected of one load of the whole topic.

    The decoded fields are stored once, as the counts read them several times.
    """
    wh = _warehouse(spark, data_dir, "run-counts")
    wh.append("decoded", decode_records(read_messages(spark, data_dir)).drop("key", "value", "raw_value"))
    decoded = wh.table("decoded")
    bounds = loader.batch_time_bounds(loader.accepted(decoded))
    return load_records(decoded, wh.history(), F.current_timestamp(), bounds).counts


def ingest_topic_batch(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the whole topic into a warehouse seeded with the stored history.

    Writes history, latest state, quarantine, run counts and read positions
    under the shared folder; returns the rows the load appended.
    """
    wh = _warehouse(spark, data_dir, "ingest", warehouse)
    loaded_at = _loaded_at()
    ingest(wh, read_messages(spark, data_dir), loaded_at)
    return inserted_by(wh, loaded_at)


def resume_ingest_from_offsets(spark: SparkSession, data_dir: str, group_id: str = "dag-ingest",
                               warehouse: str | None = None) -> DataFrame:
    """Load only the records a consumer group has not committed yet; returns appended rows."""
    wh = _warehouse(spark, data_dir, "resume", warehouse)
    loaded_at = _loaded_at()
    todo = records_after_offsets(read_messages(spark, data_dir), read_offsets(spark, data_dir), group_id)
    ingest(wh, todo, loaded_at)
    return inserted_by(wh, loaded_at)


def upsert_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state after merging all accepted topic records into the stored state."""
    wh = _warehouse(spark, data_dir, "latest")
    decoded = decode_records(read_messages(spark, data_dir))
    stamp = F.lit(_loaded_at().strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    accepted = loader.enrich(loader.accepted(decoded), stamp)
    current = loader.latest_from_history(read_snapshots(spark, data_dir))
    wh.publish_latest(loader.merge_latest(current, accepted, stamp))
    return wh.latest()


def collect_station_pages(spark: SparkSession, data_dir: str,
                          topic_name: str = "station-availability") -> DataFrame:
    """Keyed station messages from the landed API pages, also published to a landed topic folder.

    The messages are checkpointed once, so the published records and the
    returned rows are the same computation.
    """
    ensure_utc(spark)
    target = new_run_folder(spark, "topic")
    messages = collect_pages(read_pages(spark, data_dir)).checkpoint(eager=True)
    publish_to_files(messages, target, topic_name)
    return messages.select(*MESSAGE_COLUMNS)


def publish_pages_to_topic(spark: SparkSession, data_dir: str, partitions: int = 1, topic_name: str = "station-availability",
                           topic_folder: str | None = None) -> DataFrame:
    """Append the messages of all landed pages to the lasting topic; returns the new records as read back from it.

    The topic holds the landed records of the data folder and whatever earlier
    runs appended to `topic_folder`. With a broker, ``publish_to_kafka`` does the
    same, acknowledged by all replicas, and the broker gives the offsets.
    """
    ensure_utc(spark)
    folder = topic_folder or new_run_folder(spark, "topic")
    messages = collect_pages(read_pages(spark, data_dir), keep_position=True)
    held = read_messages(spark, data_dir).select("topic", "partition", "offset")
    earlier = landed_topic(spark, folder)
    if earlier is not None:
        held = held.unionByName(earlier.select("topic", "partition", "offset"))
    return append_to_topic(messages, folder, topic_name, ["collected_at", "page_id", "pos"], held, partitions)


def audit_topic_against_history(spark: SparkSession, data_dir: str, group_id: str = "dag-ingest") -> DataFrame:
    """Records a consumer group has read past that the history lacks, or holds with other values."""
    ensure_utc(spark)
    read = audit.committed_records(read_messages(spark, data_dir), read_offsets(spark, data_dir), group_id)
    return audit.compare_with_history(decode_records(read), read_snapshots(spark, data_dir))


def load_pages_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed pages straight into a warehouse seeded with the history; returns appended rows."""
    wh = _warehouse(spark, data_dir, "pages")
    loaded_at = _loaded_at()
    ingest_pages(wh, read_pages(spark, data_dir), loaded_at)
    return inserted_by(wh, loaded_at)


# --- refresh --------------------------------------------------------------------

def _history_dates(wh) -> list:
    """Collection dates present in the history (one small row per date)."""
    return [r[0] for r in wh.history().select(F.to_date("collected_at")).distinct().collect()]


def _stored(wh: Warehouse, table: str, build) -> DataFrame:
    """A stored table; where nothing was ever written, what `build` makes of no snapshots."""
    stored = wh.table(table)
    return build(wh.history().limit(0)) if stored is None else stored


def refresh_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup table, built date partition by date partition; returns the table.

    Over a stored history every date counts as touched (an initial build);
    after a load only the pending dates are refreshed (``plans.refresh``).
    """
    wh = _warehouse(spark, data_dir, "hourly")
    refresh_rollups(wh, _history_dates(wh), tables=("hourly",))
    return _stored(wh, "hourly", rollups.hourly_station_stats).select(*HOURLY_COLUMNS)


def refresh_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rollup table, built date partition by date partition; returns the table."""
    wh = _warehouse(spark, data_dir, "daily")
    refresh_rollups(wh, _history_dates(wh), tables=("daily",))
    return _stored(wh, "daily", rollups.daily_station_stats).select(*DAILY_COLUMNS)


def data_quality_checks(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Warn-only checks: bikes above capacity and recent data, over the last 10 minutes."""
    checks = quality.data_quality_checks(_snapshots(spark, data_dir), as_of)
    quality.log_warnings(checks.collect())
    return checks


def refresh_cycle(spark: SparkSession, data_dir: str, as_of=AS_OF, warehouse: str | None = None) -> DataFrame:
    """Rollups, ranking run and quality checks at one as_of; returns the checks."""
    wh = _warehouse(spark, data_dir, "cycle", warehouse)
    if wh.table("hourly") is None:
        mark_history_pending(wh)
    return run_refresh_cycle(wh, as_of)


def run_load_cycle(spark: SparkSession, data_dir: str, as_of=None, group_id: str = "dag-ingest",
                   warehouse: str | None = None) -> DataFrame:
    """The whole scheduled cycle on one warehouse: load what is unread, refresh, rank, check.

    Loads the topic records that neither the consumer group nor an earlier
    cycle has read. `as_of` defaults to the newest collection time of the
    history after the load. Returns one row (measure, value) per count of the
    load, size of a stored table and observed value of a quality check.
    """
    wh = _warehouse(spark, data_dir, "load-cycle", warehouse)
    return cycle.load_cycle(wh, records_after_offsets(read_messages(spark, data_dir), read_offsets(spark, data_dir),
                                                      group_id), as_of)


def indicator_report(spark: SparkSession, data_dir: str, as_of=None, group_id: str = "dag-ingest",
                     warehouse: str | None = None) -> DataFrame:
    """All eight indicators as (indicator, item, station_name, measure, value) rows, read from the stored tables of a cycle.

    Runs the scheduled cycle first, so the tables are up to date at `as_of`.
    """
    wh = _warehouse(spark, data_dir, "report", warehouse)
    unread = records_after_offsets(read_messages(spark, data_dir), read_offsets(spark, data_dir), group_id)
    cycle.load_cycle(wh, unread, as_of)
    return reporting.indicator_report(wh, as_of or cycle.newest_collection(wh) or cycle.EPOCH)


def ranking_backfill(spark: SparkSession, data_dir: str, day_start=DAY_START, count: int = 288) -> DataFrame:
    """Ranking history as if a run had been computed every 5 minutes over one day."""
    wh = _warehouse(spark, data_dir, "backfill")
    runs = ranking.ranking_runs(wh.history(), day_start, dt.timedelta(minutes=5), count)
    write_ranking_history(wh, runs)
    stored = wh.table("ranking")
    return (runs.limit(0) if stored is None else stored).select(*RANKING_COLUMNS)


def ranking_top_stability(spark: SparkSession, data_dir: str, day_start=DAY_START, count: int = 288,
                          n: int = 10) -> DataFrame:
    """Churn of the ten most saturated stations between consecutive 5-minute ranking runs of a day."""
    runs = ranking.ranking_runs(_snapshots(spark, data_dir), day_start, dt.timedelta(minutes=5), count)
    return ranking.top_list_stability(runs, n)


# --- maintenance ----------------------------------------------------------------

def rebuild_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history partitioned by date and sorted for station lookups; returns it."""
    target = new_run_folder(spark, "history")
    rewrite_history(_snapshots(spark, data_dir), target)
    return spark.read.parquet(target).select(*SNAPSHOT_COLUMNS, "collected_date")


def unify_status_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """History with one spelling of the closed status.

    Lays the history out by date and then rewrites only the dates that hold
    the other spelling.
    """
    snapshots = _snapshots(spark, data_dir)
    if snapshots.isEmpty():
        return snapshots.select(*SNAPSHOT_COLUMNS)
    target = new_run_folder(spark, "history")
    rewrite_history(snapshots, target)
    unify_status_in_place(spark, target)
    return spark.read.parquet(target).select(*SNAPSHOT_COLUMNS)


def replay_history_to_topic(spark: SparkSession, data_dir: str,
                            topic_name: str = "station-availability") -> DataFrame:
    """Stored snapshots as keyed station messages, published to a landed topic folder."""
    target = new_run_folder(spark, "replay")
    messages = replay_messages(_snapshots(spark, data_dir)).checkpoint(eager=True)
    publish_to_files(messages, target, topic_name)
    return messages


# --- streams --------------------------------------------------------------------

def _stream_run(spark: SparkSession, data_dir: str, name: str):
    ensure_utc(spark)
    root = new_run_folder(spark, name)
    return Warehouse(spark, root), root + "/_checkpoint"


def _load_stream(spark: SparkSession, data_dir: str, name: str, max_records: int) -> Warehouse:
    ensure_utc(spark)
    root = new_run_folder(spark, name)
    wh = Warehouse(spark, root, seed_history=table_path(data_dir, SNAPSHOTS))
    stream = stream_sources.landed_records(spark, table_path(data_dir, MESSAGES))
    ingest_stream.start_ingest_stream(wh, stream, root + "/_checkpoint", max_records=max_records).awaitTermination()
    return wh


def ingest_topic_stream(spark: SparkSession, data_dir: str, max_records: int = ingest_stream.MAX_RECORDS) -> DataFrame:
    """Run the load as a stream over the landed topic; returns the rows it appended.

    The history starts from the stored snapshot table; the stream drains
    what is available, at most `max_records` at a time and in the order of
    the topic, and stops, resuming from its checkpoint when started again.
    """
    wh = _load_stream(spark, data_dir, "ingest-stream", max_records)
    stored = wh.own_history()
    return (wh.history().limit(0) if stored is None else stored).select(*SNAPSHOT_COLUMNS)


def ingest_counts_stream(spark: SparkSession, data_dir: str, max_records: int = ingest_stream.MAX_RECORDS) -> DataFrame:
    """Totals of received, inserted, duplicate and rejected records of the streamed load."""
    return ingest_stream.stream_totals(_load_stream(spark, data_dir, "counts-stream", max_records))


def _snapshot_stream(spark: SparkSession, data_dir: str):
    return stream_sources.landed_snapshots(spark, table_path(data_dir, SNAPSHOTS))


def hourly_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup kept current from the snapshot stream."""
    wh, ck = _stream_run(spark, data_dir, "hourly-stream")
    monitors.start_hourly_stream(wh, _snapshot_stream(spark, data_dir), ck).awaitTermination()
    return monitors.hourly_result(wh)


def latest_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state per station kept current from the snapshot stream."""
    wh, ck = _stream_run(spark, data_dir, "latest-stream")
    monitors.start_latest_stream(wh, _snapshot_stream(spark, data_dir), ck).awaitTermination()
    return wh.latest()


def network_overview_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network overview after the last batch of the snapshot stream."""
    wh, ck = _stream_run(spark, data_dir, "overview-stream")
    monitors.start_overview_stream(wh, _snapshot_stream(spark, data_dir), ck).awaitTermination()
    return monitors.overview_result(wh)


def freshness_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-minute windows without any snapshot, from the snapshot stream."""
    wh, ck = _stream_run(spark, data_dir, "freshness-stream")
    monitors.start_freshness_stream(wh, _snapshot_stream(spark, data_dir), ck).awaitTermination()
    return monitors.freshness_result(wh)


def saturation_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saturated / cleared events per station from the snapshot stream."""
    wh, ck = _stream_run(spark, data_dir, "saturation-stream")
    monitors.start_saturation_stream(wh, _snapshot_stream(spark, data_dir), ck).awaitTermination()
    return monitors.saturation_result(wh)
