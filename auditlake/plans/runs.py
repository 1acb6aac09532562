"""Jobs over a data folder: each reads the stored tables it needs from
``data_dir`` and returns the job's result as a DataFrame.

These are the entry points a scheduler calls; the operators they use take
and return DataFrames and can be composed with other Spark code.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.events import DATE_COLUMN, with_defaults
from auditlake.operators import access, activity, archive
from auditlake.operators import documents as D
from auditlake.operators import event_table
from auditlake.operators import logs as L
from auditlake.operators import profiles
from auditlake.operators import reports as R
from auditlake.operators import tailing
from auditlake.operators.collections import edit_collection as edited
from auditlake.operators.coverage import source_coverage as coverage_of
from auditlake.operators.detections import guessed_logins as logins_after_failures
from auditlake.operators.detections import rule_alerts as alerts_of
from auditlake.operators.spill import reload_spill_files
from auditlake.plans import summary
from auditlake.schema import EVENT_COLUMNS
from auditlake.session import is_folder, work_dir
from auditlake.sources import documents as docsrc
from auditlake.sources import logs as logsrc
from auditlake.sources.tables import load_table, table_path
from auditlake.streaming import events as S

log = logging.getLogger(__name__)

AS_OF = R.DEFAULT_AS_OF


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "siem_events")


# --- event reports -----------------------------------------------------------


def event_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events with the report defaults filled in for missing fields."""
    return with_defaults(_events(spark, data_dir))


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored events per event type (dashboard panel)."""
    return R.events_by_type(_events(spark, data_dir))


def events_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored events per severity value, case-sensitive (dashboard panel)."""
    return R.events_by_severity(_events(spark, data_dir))


def events_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored events per host (host list panel)."""
    return R.events_by_host(_events(spark, data_dir))


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of stored events (summary counter; no time filter)."""
    return R.event_count(_events(spark, data_dir))


def critical_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of events whose severity is exactly high or critical."""
    return R.critical_count(_events(spark, data_dir))


def unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct hosts that sent events."""
    return R.unique_hosts(_events(spark, data_dir))


def approx_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct hosts, for very large event stores."""
    return R.approx_unique_hosts(_events(spark, data_dir))


def approx_users_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct users seen on each host."""
    return R.approx_users_per_host(_events(spark, data_dir))


def approx_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most events, counts as estimates allow."""
    return R.approx_top_users(_events(spark, data_dir), k=10)


def active_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host with its last activity and event count, most recent first."""
    return R.active_agents(_events(spark, data_dir))


def agent_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host's last activity, event count and latest event's type and severity."""
    return R.agent_status(_events(spark, data_dir))


def agent_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent status with the age of the last activity and the normalised severity."""
    return R.agent_board(_events(spark, data_dir), as_of=AS_OF)


def time_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human-readable age of each host's last activity at the reference time."""
    return R.agent_ages(_events(spark, data_dir), as_of=AS_OF)


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the day before the reference time counted by UTC hour of day (24 rows)."""
    return R.timeline(_events(spark, data_dir), as_of=AS_OF, hours=24)


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts per hour label read from the timestamp text."""
    return R.hourly_counts(_events(spark, data_dir))


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's timestamp text and the UTC instant read from it."""
    return R.event_times(_events(spark, data_dir))


def severity_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's normalised severity level and display label."""
    return R.severity_levels(_events(spark, data_dir))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the 24 hours before the reference time, future-dated ones included."""
    return R.recent_events(_events(spark, data_dir), as_of=AS_OF, hours=24)


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, hosts and users of the last seven days for every day, from stored daily summaries."""
    table = work_dir(spark, "daily-summaries")
    activity.add_to_summaries(_events(spark, data_dir), "stored-events", table)
    return activity.rolling_activity(activity.read_summaries(spark, table), days=7)


def recent_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recent login and privilege events."""
    return R.recent_auth(_events(spark, data_dir), k=10)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest users with their last activity."""
    return R.top_users(_events(spark, data_dir), k=10)


def top_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest processes, each with the host that runs it most."""
    return R.top_processes(_events(spark, data_dir), k=10)


def page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events 101 to 150 in recency order (one page of the event list)."""
    return R.page(_events(spark, data_dir), skip=100, limit=50)


def page_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paging counters of the event list for that page."""
    return R.page_info(_events(spark, data_dir), skip=100, limit=50)


def search_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose type contains "ssh", ignoring case."""
    return R.search_type(_events(spark, data_dir), "SSH")


def search_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose severity is "high", ignoring case."""
    return R.search_severity(_events(spark, data_dir), "High")


def search_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose host or source contains "bastion", ignoring case."""
    return R.search_host(_events(spark, data_dir), " BASTION ")


def search_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first search page of high-severity ssh events from hosts or sources matching "app"."""
    return R.search_events(_events(spark, data_dir), type="ssh", severity="high", host="app", page_no=1)


# --- log normalisation -------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "log_lines")


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "accounts")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed log lines without control bytes; lines left empty are dropped."""
    return L.clean_lines(_lines(spark, data_dir))


def audit_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The msg, uid, auid, pid, exe, comm, a0 and a1 fields of every audit line."""
    return L.audit_fields(_lines(spark, data_dir))


def audit_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event type and severity of every audit line, from its msg field."""
    return L.audit_classify(_lines(spark, data_dir))


def resolve_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account name for every audit line's auid or uid, from the host's account directory."""
    return L.resolve_users(_lines(spark, data_dir), _accounts(spark, data_dir))


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit lines as complete security events."""
    return L.audit_events(_lines(spark, data_dir), _accounts(spark, data_dir))


def syslog_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event type and severity of every syslog and auth line."""
    return L.syslog_classify(_lines(spark, data_dir))


def syslog_security_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each syslog and auth line holds a security keyword."""
    return L.syslog_security_flag(_lines(spark, data_dir))


def syslog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Syslog and auth lines as complete security events."""
    return L.syslog_events(_lines(spark, data_dir))


def shell_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shell-history lines as command_execution events rated high or medium."""
    return L.shell_events(_lines(spark, data_dir))


def generic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of other sources as log_entry events named after the source."""
    return L.generic_events(_lines(spark, data_dir))


def ingest_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise every landed line and write the event table; returns the written events."""
    events = L.ingest_log_lines(_lines(spark, data_dir), _accounts(spark, data_dir))
    return event_table.append_events(events, work_dir(spark, "events"), by_day=True).select(*events.columns)


def stamp_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed line as an event with its landing time and origin host, repeats included."""
    return L.normalize(_lines(spark, data_dir), _accounts(spark, data_dir)).select(
        "timestamp", "hostname", "path", "inode", "line_no", "source", "event_type", "severity",
        "user", "process", "command", "raw_log",
    )


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the landed log files that the agents' configuration asks for."""
    return logsrc.landed_lines(
        load_table(spark, data_dir, "landed_files"), load_table(spark, data_dir, "log_sources")
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What landed of each configured log file, and what is missing."""
    return coverage_of(load_table(spark, data_dir, "log_sources"), _lines(spark, data_dir))


def fill_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring ingested, tailed and spilled events into the table that holds the stored ones."""
    folder = work_dir(spark, "event-store")
    table = f"{folder}/events"
    event_table.append_events(_events(spark, data_dir), table)
    add_new_events(spark, data_dir, folder)
    return event_table.read_events(spark, table).select(*EVENT_COLUMNS)


def add_new_events(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Run all three ways of ingestion into ``folder/events``; running it again adds nothing."""
    table = f"{folder}/events"
    lines = _lines(spark, data_dir)
    ingested = L.ingest_log_lines(lines, _accounts(spark, data_dir))
    event_table.append_events(ingested, table, ids=L.line_event_ids(lines), by_day=True)
    tailing.tail_ingest(
        load_table(spark, data_dir, "file_snapshots"),
        load_table(spark, data_dir, "file_positions"),
        load_table(spark, data_dir, "log_sources"),
        _accounts(spark, data_dir),
        f"{folder}/tailing",
        ingested_at=TAIL_INGESTED_AT,
        event_table=table,
    )
    reload_spill_files(load_table(spark, data_dir, "spill_files"), table, f"{folder}/spill-quarantine")


def drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table anew without events that agents sent again."""
    cleaned = event_table.write_without_resent(_events(spark, data_dir), work_dir(spark, "events"))
    log.info("removed %d resent events", cleaned.removed)
    return cleaned.events.select(*EVENT_COLUMNS)


def rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts whose recent events reach the threshold of a stored alert rule."""
    rules = docsrc.read_documents(_doc_store(spark, data_dir)).where("collection = 'alert_rules'")
    result = alerts_of(rules, _events(spark, data_dir))
    for rule in result.unusable_rules.select("rule_id", "rule_name").toLocalIterator():
        log.warning("rule %s (%s) has no match or no number as threshold", rule.rule_id, rule.rule_name)
    return result.alerts


def guessed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ssh logins that came after repeated failures of the same account."""
    return logins_after_failures(_events(spark, data_dir))


def account_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each account was last used, with those never used and those that no host lists."""
    return access.account_review(_accounts(spark, data_dir), _events(spark, data_dir))


def attack_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses from which passwords of several accounts were tried."""
    return access.attack_addresses(_events(spark, data_dir))


def breach_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts and users that an intruder may have reached after a guessed login."""
    return access.breach_reach(_events(spark, data_dir))


def archive_events(spark: SparkSession, data_dir: str, as_of: str = AS_OF, keep_days: int = 7) -> DataFrame:
    """Move old events to the archive; returns the events of both places."""
    base = work_dir(spark, "retention")
    result = archive.archive_events(_events(spark, data_dir), f"{base}/events", f"{base}/archive", as_of, keep_days)
    kept = result.events.select(*EVENT_COLUMNS, F.lit(None).cast("date").alias(archive.ARCHIVE_DAY))
    return kept.unionAll(result.archive)


def reparse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table anew with all lines parsed by the present rules."""
    result = archive.write_reparsed(_events(spark, data_dir), _accounts(spark, data_dir), work_dir(spark, "events"))
    log.info("parsing changed %d events", result.changed)
    return result.events.select(*EVENT_COLUMNS, "changed")


# --- document store ----------------------------------------------------------

# Filters of the document lookups, as a client of the store writes them.
FIND_FILTERS = {
    "find": {"$or": [{"severity": "High"}, {"threshold": {"$gt": 40}}]},
    "find_eq": {"port": 22},
    "find_eq_null": {"age": None},
    "find_eq_nested": {"tags": ["prod", "linux"]},
    "find_gt": {"age": {"$gt": 30}},
    "find_lt": {"threshold": {"$lt": 10}},
    "find_range": {"age": {"$gt": 18, "$lt": 65}},
    "find_like": {"name": {"$like": "web-%"}},
    "find_in": {"port": {"$in": [22, "443", None]}},
    "find_exists": {"Port": {}},
    "find_all_fields": {"enabled": True, "port": 22, "addr.dc": "dc-east"},
    "find_and": {"$and": [{"enabled": True}, {"$or": [{"port": 22}, {"port": 443}]}], "collection": "x"},
    "find_or": {"$or": [{"severity": "critical"}, {"threshold": {"$gt": 40}}], "enabled": True},
    "find_unknown_operator": {
        "$or": [{"age": {"$gte": 30}}, {"port": {"$ne": 22}}, {"addr": {"dc": "dc-east"}}]
    },
}
DELETE_FILTER = {"enabled": False}
CLUSTER_FIELD = "port"


def _doc_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "doc_store")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose body is a JSON object; rejected rows go to a quarantine folder."""
    docs = docsrc.read_documents(_doc_store(spark, data_dir), quarantine=work_dir(spark, "quarantine"))
    return docs.select("_id", "collection", "body")


def _find_in_store(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return D.find_documents(_doc_store(spark, data_dir), FIND_FILTERS[name])


def find(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose severity is the text High or whose threshold is a number above 40."""
    return _find_in_store(spark, data_dir, "find")


def find_eq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose ``port`` is the number 22 (22.0 too); text, booleans and null do not match."""
    return _find_in_store(spark, data_dir, "find_eq")


def find_eq_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents holding the key ``age`` with the value null; a missing key does not match."""
    return _find_in_store(spark, data_dir, "find_eq_null")


def find_eq_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose ``tags`` is exactly the array ``["prod", "linux"]``, in that order."""
    return _find_in_store(spark, data_dir, "find_eq_nested")


def find_gt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose ``age`` is a number strictly above 30."""
    return _find_in_store(spark, data_dir, "find_gt")


def find_lt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose ``threshold`` is a number strictly below 10."""
    return _find_in_store(spark, data_dir, "find_lt")


def find_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose ``age`` is a number strictly between 18 and 65."""
    return _find_in_store(spark, data_dir, "find_range")


def find_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose ``name`` matches ``web-%`` as a whole, ignoring ASCII case."""
    return _find_in_store(spark, data_dir, "find_like")


def find_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose ``port`` is the number 22, the text "443" or null."""
    return _find_in_store(spark, data_dir, "find_in")


def find_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents holding the key ``Port`` (exactly so spelled), whatever its value."""
    return _find_in_store(spark, data_dir, "find_exists")


def find_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with ``enabled`` true, ``port`` 22 and the literal key ``addr.dc`` equal to dc-east."""
    return _find_in_store(spark, data_dir, "find_all_fields")


def find_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with ``enabled`` true and ``port`` 22 or 443; the key beside ``$and`` is ignored."""
    return _find_in_store(spark, data_dir, "find_and")


def find_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with severity critical or threshold above 40; the key beside ``$or`` is ignored."""
    return _find_in_store(spark, data_dir, "find_or")


def find_unknown_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups using operators the language lacks: nothing matches, and a warning says why."""
    return _find_in_store(spark, data_dir, "find_unknown_operator")


def insert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the accepted doc_store rows as one batch into a new collection table."""
    result = D.insert_documents(
        _doc_store(spark, data_dir), work_dir(spark, "collection"), batch_id="doc_store-import"
    )
    return result.inserted


def delete_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove disabled documents; the remaining ones form the new table version."""
    result = D.delete_documents(_doc_store(spark, data_dir), DELETE_FILTER, work_dir(spark, "collection"))
    return result.remaining


def cluster_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the collection ordered by ``port``; returns its documents."""
    table = D.cluster_by(_doc_store(spark, data_dir), CLUSTER_FIELD, work_dir(spark, "collection"))
    return table.select(*D.DOC_COLUMNS)


def cluster_by_two_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the collections so that lookups by ``port`` and by ``name`` both skip data; returns the documents."""
    folder = work_dir(spark, "collection")
    table = D.cluster_by(_doc_store(spark, data_dir), CLUSTER_FIELD, folder, second="name")
    return table.select(*D.DOC_COLUMNS)


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every document with its id as JSON lines; returns what was written."""
    return D.export_json(_doc_store(spark, data_dir), work_dir(spark, "export"))


def import_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the collection dumps; dumps that fail to parse are reported."""
    result = docsrc.import_collection(load_table(spark, data_dir, "store_dumps"))
    report = work_dir(spark, "failed-dumps")
    result.failed.write.mode("errorifexists").parquet(report)
    log.info("dumps that failed to parse are listed in %s", report)
    return result.documents


def restore_collections(spark: SparkSession, data_dir: str, as_of: str = "2026-03-20T00:00:00Z") -> DataFrame:
    """All collections as of their newest readable dumps; what could not be read is reported."""
    result = docsrc.restore_collections(load_table(spark, data_dir, "store_dumps"), as_of)
    out = work_dir(spark, "restored")
    result.documents.write.partitionBy("collection").parquet(f"{out}/documents")
    result.unreadable.write.parquet(f"{out}/unreadable-dumps")
    result.lost.write.parquet(f"{out}/lost-collections")
    log.info("unreadable dumps and lost collections are listed in %s", out)
    restored = spark.read.schema(result.documents.schema).parquet(f"{out}/documents")
    return restored.select("collection", "_id", "body")


def profile_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of each collection with their types, how often they occur and how much they vary."""
    return profiles.profile_collections(_doc_store(spark, data_dir))


def collection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each dump of a collection added, changed and removed; unreadable dumps are reported."""
    history = profiles.collection_history(load_table(spark, data_dir, "store_dumps"))
    report = work_dir(spark, "unreadable-dumps")
    history.unreadable.write.parquet(report)
    log.info("dumps that were passed over are listed in %s", report)
    return history.changes


# What happens to a collection in turn: a request and what it works on.
EDITS = (
    ("insert", "assets"),
    ("delete", {"enabled": False}),
    ("cluster", "port"),
    ("insert", "users"),
    ("delete", {"age": {"$gt": 40}}),
    ("insert", "assets"),
)


def edit_collection(spark: SparkSession, data_dir: str, requests: tuple = EDITS) -> DataFrame:
    """Carry out inserts, deletes and layout changes on one collection; returns what it then holds.

    ``insert`` names a collection of ``doc_store`` whose documents are added.
    """
    result = edited(_doc_store(spark, data_dir), requests, work_dir(spark, "collection"))
    for request in result.requests:
        refused = request.refused.count() if request.refused is not None else 0
        log.info("%s: %d documents, %d refused", request.name, request.count, refused)
    return result.documents


def load_spill_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload spilled events: accepted files go to the event table, the rest to quarantine."""
    result = reload_spill_files(load_table(spark, data_dir, "spill_files"))
    return result.events


# --- file tailing ------------------------------------------------------------

TAIL_INGESTED_AT = "2026-03-31T12:00:00.000Z"


def new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines written to watched files since the saved positions."""
    return tailing.new_lines(
        load_table(spark, data_dir, "file_snapshots"), load_table(spark, data_dir, "file_positions")
    )


def next_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the positions table for the next tailing run; returns what was saved."""
    out = work_dir(spark, "positions")
    tailing.next_positions(
        load_table(spark, data_dir, "file_snapshots"), load_table(spark, data_dir, "file_positions")
    ).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def tail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One collection run over all hosts; returns the events it committed."""
    run = tailing.tail_ingest(
        load_table(spark, data_dir, "file_snapshots"),
        load_table(spark, data_dir, "file_positions"),
        load_table(spark, data_dir, "log_sources"),
        _accounts(spark, data_dir),
        work_dir(spark, "tailing"),
        ingested_at=TAIL_INGESTED_AT,
    )
    return run.events.drop("run_id")


# --- streaming ---------------------------------------------------------------


def _stream_of(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The files of table ``name`` as a stream; the table is one file or a folder of them."""
    schema, path = load_table(spark, data_dir, name).schema, table_path(data_dir, name)
    if is_folder(spark, path):
        return S.read_stream(spark, path, schema, max_files_per_trigger=max_files)
    return S.read_stream(spark, data_dir, schema, name_glob=f"{name}.parquet", max_files_per_trigger=max_files)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed log lines as a stream until caught up; returns the events written."""
    base = work_dir(spark, "stream-ingest")
    query = S.ingest_stream(
        _stream_of(spark, data_dir, "log_lines", max_files=100),
        _accounts(spark, data_dir),
        f"{base}/events",
        f"{base}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return event_table.read_events(spark, f"{base}/events").drop(DATE_COLUMN)


def stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the stored events as a stream to a new event table; returns the table."""
    base = work_dir(spark, "stream-sink")
    query = S.deliver_stream(
        _stream_of(spark, data_dir, "siem_events", max_files=100),
        f"{base}/events",
        f"{base}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return event_table.read_events(spark, f"{base}/events").select(*EVENT_COLUMNS)


def stream_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the events of the landed log lines, read as a stream, to the table of the stored events."""
    base = work_dir(spark, "store")
    event_table.append_events(_events(spark, data_dir), f"{base}/events")
    query = S.ingest_stream(
        _stream_of(spark, data_dir, "log_lines", max_files=100),
        _accounts(spark, data_dir),
        f"{base}/events",
        f"{base}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return event_table.read_events(spark, f"{base}/events").select(*EVENT_COLUMNS)


def _live_panel(spark: SparkSession, panel: DataFrame, keys: list[str]) -> DataFrame:
    """Run a live panel until its stream is caught up; returns its current rows."""
    base = work_dir(spark, "live-panel")
    S.changes_stream(panel, f"{base}/changes", f"{base}/checkpoint", keys, available_now=True).awaitTermination()
    return S.current_view(spark, f"{base}/changes", panel.schema, keys)


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts per hour, type and severity over the event stream, once caught up."""
    panel = S.live_event_counts(_stream_of(spark, data_dir, "siem_events"))
    return _live_panel(spark, panel, ["window_start", "event_type", "severity"])


def stream_agent_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running agent status over the event stream, once caught up, in agent-panel order."""
    panel = S.live_agent_status(_stream_of(spark, data_dir, "siem_events"))
    return _live_panel(spark, panel, ["hostname"]).orderBy(F.col("last_activity").desc(), F.col("hostname"))


# --- one-row reports ---------------------------------------------------------


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's one-row summary over all stored events."""
    return summary.dashboard_summary(_events(spark, data_dir))


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-24-hours report before the reference time."""
    return summary.daily_report(_events(spark, data_dir), as_of=AS_OF)
