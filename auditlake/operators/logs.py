"""Turning raw log lines into classified security events.

Each parser is a projection of built-in column expressions (regular
expressions, substring tests and ``when`` chains), so the whole job runs
inside whole-stage code generation without Python.  Lines are routed by the
name of the source that collected them:

* ``auditd``         -- audit records (:func:`audit_events`)
* ``syslog``/``auth``-- system and authentication logs (:func:`syslog_events`)
* ``bash_history``   -- shell history (:func:`shell_events`)
* anything else      -- plain ``log_entry`` events (:func:`generic_events`)

Keyword tests are substring tests on the ASCII-lower-cased line; regular
expressions are case-sensitive on the cleaned line and take the first match.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.schema import EVENT_FIELDS

# Control characters U+0000..U+001F other than tab, LF and CR.
CONTROL_CHARS = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"

AUDIT_FIELDS = ("msg", "uid", "auid", "pid", "exe", "comm", "a0", "a1")

# Audit keywords, in the order they are tried against the lower-cased msg
# value: (keyword, event type, severity).
AUDIT_TYPES = (
    ("user_login", "user_login", "low"),
    ("user_logout", "user_logout", "low"),
    ("user_auth", "user_auth", "medium"),
    ("cred_acq", "credential_acquire", "medium"),
    ("execve", "command_execution", "high"),
    ("syscall", "syscall", "info"),
    ("path", "file_access", "info"),
    ("config_change", "config_change", "high"),
    ("service_start", "service_start", "high"),
    ("service_stop", "service_stop", "high"),
)

# A syslog or auth line is security-relevant when it holds one of these words.
SECURITY_KEYWORDS = ("sudo", "sshd", "auth", "login", "failed", "password", "cron", "kernel", "session")
# Words that mark a failure.
FAILURE_WORDS = ("fail", "error", "denied", "invalid", "refused")

# Shell commands rated high: by prefix, and by substring.
SHELL_HIGH_PREFIXES = ("sudo", "su ", "service", "systemctl")
SHELL_HIGH_SUBSTRINGS = ("passwd", "chmod", "chown", "rm ", "dd ", "mkfs", "fdisk", "iptables")

PARSED_SOURCES = ("auditd", "syslog", "auth", "bash_history")

# Process name of a syslog line: "name[pid]:", else "name: ".
PROCESS_WITH_PID = "(?<!\\w)(\\w++)\\[\\d++\\]:"
PROCESS_WITH_COLON = "(?<!\\w)(\\w++):\\s"

EVENT_OUTPUT = (
    "hostname", "path", "inode", "line_no", "source", "event_type", "severity",
    "user", "process", "command", "raw_log",
)


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z only; every other character is kept."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def clean_line(c: Column) -> Column:
    """Remove control characters except tab, LF and CR."""
    return F.regexp_replace(c, CONTROL_CHARS, "")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Strip control bytes from ``line`` and drop lines left empty; repeats stay."""
    cleaned = lines.withColumn("line", clean_line(F.col("line")))
    return cleaned.filter(F.col("line") != "")


def audit_value(line: Column, name: str) -> Column:
    """First ``name=`` value in the line, unquoted; "" when absent.

    The name is matched anywhere, so ``uid`` can read the value of ``auid``
    and ``pid`` that of ``ppid`` when those come first.
    """
    raw = F.regexp_extract(line, name + '=([^\\s"]+|"[^"]*")', 1)
    return F.trim(raw, F.lit('"'))


def _contains_any(lc: Column, words) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | lc.contains(w)
    return out


def audit_field_columns(line: Column) -> list[Column]:
    return [audit_value(line, n).alias(n) for n in AUDIT_FIELDS]


def audit_fields(lines: DataFrame) -> DataFrame:
    """The fields msg, uid, auid, pid, exe, comm, a0 and a1 of each audit line."""
    audit = clean_lines(lines.filter(F.col("source_name") == "auditd"))
    return audit.select("hostname", "path", "inode", "line_no", *audit_field_columns(F.col("line")))


def audit_type(text: Column) -> tuple[Column, Column]:
    """Event type and severity from the first audit keyword found in ``text``."""
    lc = ascii_lower(text)
    etype = None
    sev = None
    for keyword, name, level in AUDIT_TYPES:
        cond = lc.contains(keyword)
        etype = F.when(cond, F.lit(name)) if etype is None else etype.when(cond, F.lit(name))
        sev = F.when(cond, F.lit(level)) if sev is None else sev.when(cond, F.lit(level))
    return etype.otherwise(F.lit("audit_event")), sev.otherwise(F.lit("info"))


def audit_classify(lines: DataFrame, on: str = "msg") -> DataFrame:
    """Audit event type and severity from the ``msg`` value (or ``type`` with ``on="type"``)."""
    fields = audit_fields(lines)
    if on == "type":
        audit = clean_lines(lines.filter(F.col("source_name") == "auditd"))
        fields = audit.select(
            "hostname", "path", "inode", "line_no",
            audit_value(F.col("line"), "msg").alias("msg"),
            audit_value(F.col("line"), "type").alias("_key"),
        )
        etype, sev = audit_type(F.col("_key"))
        return fields.select(
            "hostname", "path", "inode", "line_no", "msg",
            etype.alias("event_type"), sev.alias("severity"),
        )
    etype, sev = audit_type(F.col("msg"))
    return fields.select(
        "hostname", "path", "inode", "line_no", "msg",
        etype.alias("event_type"), sev.alias("severity"),
    )


def account_names(accounts: DataFrame) -> DataFrame:
    """One name per (hostname, uid): the entry that comes first in the host's file."""
    return accounts.groupBy("hostname", "uid").agg(F.min_by("name", "entry_no").alias("name"))


def _leading_int(value: Column) -> Column:
    """Leading integer (optional sign, then digits) as a 32-bit int; null if none or out of range."""
    return F.regexp_extract(value, "^[+-]?[0-9]+", 0).try_cast("int")


def with_resolved_user(fields: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``user``: the account name of the line's auid, else its uid.

    ``""`` and ``-1`` are skipped.  A value with no leading integer, or one
    outside the 32-bit range, gives ``auid:<value>`` / ``uid:<value>`` and
    stops; a known id gives its name; an unknown id moves on to the next.
    The account lookup is joined twice on (hostname, uid).  Lines without an
    id to look up get a key of their own in place of the host, so that a
    shuffled join spreads them over all tasks.
    """
    names = account_names(accounts)
    tried_a = ~F.col("auid").isin("", "-1")
    tried_u = ~F.col("uid").isin("", "-1")
    keyed = fields.withColumn("_a", F.when(tried_a, _leading_int(F.col("auid")))).withColumn(
        "_u", F.when(tried_u, _leading_int(F.col("uid")))
    )
    own_key = F.concat(F.lit("\u0000"), F.xxhash64("line").cast("string"))
    keyed = keyed.withColumn("_host_a", F.when(F.col("_a").isNull(), own_key).otherwise(F.col("hostname")))
    keyed = keyed.withColumn("_host_u", F.when(F.col("_u").isNull(), own_key).otherwise(F.col("hostname")))
    by_a = names.select(
        F.col("hostname").alias("_ah"), F.col("uid").alias("_au"), F.col("name").alias("_an")
    )
    by_u = names.select(
        F.col("hostname").alias("_uh"), F.col("uid").alias("_uu"), F.col("name").alias("_un")
    )
    joined = keyed.join(
        by_a, (keyed["_host_a"] == by_a["_ah"]) & (keyed["_a"] == by_a["_au"]), "left"
    )
    joined = joined.join(
        by_u, (joined["_host_u"] == by_u["_uh"]) & (joined["_u"] == by_u["_uu"]), "left"
    )
    user = (
        F.when(tried_a & F.col("_a").isNull(), F.concat(F.lit("auid:"), F.col("auid")))
        .when(tried_a & F.col("_an").isNotNull(), F.col("_an"))
        .when(tried_u & F.col("_u").isNull(), F.concat(F.lit("uid:"), F.col("uid")))
        .when(tried_u & F.col("_un").isNotNull(), F.col("_un"))
        .otherwise(F.lit(""))
    )
    return joined.withColumn("user", user).drop(
        "_a", "_u", "_ah", "_au", "_an", "_uh", "_uu", "_un", "_host_a", "_host_u"
    )


def resolve_users(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account name resolved from each audit line's auid and uid."""
    audit = clean_lines(lines.filter(F.col("source_name") == "auditd"))
    resolved = with_resolved_user(audit.select("*", *audit_field_columns(F.col("line"))), accounts)
    return resolved.select("hostname", "path", "inode", "line_no", "auid", "uid", "user")


def audit_process(comm: Column, exe: Column) -> Column:
    """``comm`` when set, else the base name of ``exe``."""
    return F.when(comm != "", comm).otherwise(F.substring_index(exe, "/", -1))


def audit_command(a0: Column, a1: Column) -> Column:
    """The first of ``a0`` and ``a1`` that holds a ``/``, else ""."""
    return F.when(a0.contains("/"), a0).when(a1.contains("/"), a1).otherwise(F.lit(""))


def audit_events(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Complete audit events with resolved user, process and command."""
    audit = clean_lines(lines.filter(F.col("source_name") == "auditd"))
    fields = audit.select(
        "hostname", "path", "inode", "line_no", "line", *audit_field_columns(F.col("line"))
    )
    resolved = with_resolved_user(fields, accounts)
    etype, sev = audit_type(F.col("msg"))
    return resolved.select(
        "hostname", "path", "inode", "line_no",
        F.lit("auditd").alias("source"),
        etype.alias("event_type"),
        sev.alias("severity"),
        "user",
        audit_process(F.col("comm"), F.col("exe")).alias("process"),
        audit_command(F.col("a0"), F.col("a1")).alias("command"),
        F.col("line").alias("raw_log"),
    )


LOWER_LINE = "_lc"


def with_lower_line(lines: DataFrame) -> DataFrame:
    """Add the ASCII-lower-cased line once, for the many keyword tests that read it."""
    return lines.withColumn(LOWER_LINE, ascii_lower(F.col("line")))


def syslog_type(line: Column, lc: Column | None = None) -> tuple[Column, Column]:
    """Event type and severity of a syslog or auth line; each decided on its own.

    ``lc`` is the ASCII-lower-cased line when the caller has it already.
    """
    lc = ascii_lower(line) if lc is None else lc
    sshd = lc.contains("sshd")
    failure = _contains_any(lc, FAILURE_WORDS)
    etype = (
        F.when(~_contains_any(lc, SECURITY_KEYWORDS), F.lit("system_log"))
        .when(lc.contains("kernel"), F.lit("kernel_event"))
        .when(lc.contains("cron"), F.lit("cron_job"))
        .when(sshd & lc.contains("accepted"), F.lit("ssh_login"))
        .when(sshd & lc.contains("failed"), F.lit("ssh_failed_login"))
        .when(sshd & lc.contains("disconnect"), F.lit("ssh_disconnect"))
        .when(sshd, F.lit("ssh_event"))
        .when(lc.contains("sudo"), F.lit("sudo_command"))
        .when(failure, F.lit("auth_failure"))
        .otherwise(F.lit("system_event"))
    )
    sev = (
        F.when(~_contains_any(lc, SECURITY_KEYWORDS), F.lit("info"))
        .when(lc.contains("kernel"), F.lit("medium"))
        .when(sshd & lc.contains("accepted"), F.lit("medium"))
        .when(sshd & lc.contains("failed"), F.lit("high"))
        .when(sshd & lc.contains("disconnect"), F.lit("low"))
        .when(lc.contains("sudo"), F.lit("medium"))
        .when(failure, F.lit("high"))
        .otherwise(F.lit("info"))
    )
    return etype, sev


def syslog_fields(line: Column, lc: Column | None = None) -> tuple[Column, Column, Column]:
    """User, process and command of a security-relevant syslog or auth line."""
    lc = ascii_lower(line) if lc is None else lc
    flagged = _contains_any(lc, SECURITY_KEYWORDS)
    sshd_user = (
        F.when(lc.contains("accepted"), F.regexp_extract(line, "Accepted\\s+\\w+\\s+for\\s+(\\w+)", 1))
        .when(lc.contains("failed"), F.regexp_extract(line, "Failed\\s+\\w+\\s+for\\s+(\\w+)", 1))
        .otherwise(F.lit(""))
    )
    first = F.when(lc.contains("sshd"), sshd_user).otherwise(F.lit(""))
    user = (
        F.when(
            (first == "") & lc.contains("sudo"),
            F.regexp_extract(line, "sudo:\\s+(\\w+)\\s+", 1),
        ).otherwise(first)
    )
    command = F.when(
        lc.contains("sudo"), F.regexp_extract(line, "COMMAND=(/[^\\r\\n]+)", 1)
    ).otherwise(F.lit(""))
    # A match can only begin where a word run begins, so each pattern starts
    # with (?<!\w): the first match is unchanged, and a long run of word
    # characters is scanned once instead of once per position inside it.
    with_pid = F.regexp_extract(line, PROCESS_WITH_PID, 1)
    with_colon = F.regexp_extract(line, PROCESS_WITH_COLON, 1)
    process = (
        F.when(with_pid != "", with_pid)
        .when(with_colon != "", with_colon)
        .when(lc.contains("cron"), F.lit("cron"))
        .when(lc.contains("sshd"), F.lit("sshd"))
        .otherwise(F.lit(""))
    )
    empty = F.lit("")
    return (
        F.when(flagged, user).otherwise(empty),
        F.when(flagged, process).otherwise(empty),
        F.when(flagged, command).otherwise(empty),
    )


def flag_security(lines: DataFrame) -> DataFrame:
    """Add ``security``: whether a line holds one of the security keywords."""
    return lines.withColumn("security", _contains_any(ascii_lower(F.col("line")), SECURITY_KEYWORDS))


def syslog_security_flag(lines: DataFrame) -> DataFrame:
    """Each cleaned syslog and auth line with its security flag.

    Lines without a security keyword are kept as ``system_log`` events by
    :func:`syslog_events`; flagged lines go on to classification.
    """
    sys_lines = clean_lines(lines.filter(F.col("source_name").isin("syslog", "auth")))
    return flag_security(sys_lines).select("hostname", "path", "inode", "line_no", "security")


def syslog_classify(lines: DataFrame) -> DataFrame:
    """Event type and severity of each syslog and auth line."""
    sys_lines = with_lower_line(clean_lines(lines.filter(F.col("source_name").isin("syslog", "auth"))))
    etype, sev = syslog_type(F.col("line"), F.col(LOWER_LINE))
    return sys_lines.select(
        "hostname", "path", "inode", "line_no", etype.alias("event_type"), sev.alias("severity")
    )


def syslog_events(lines: DataFrame) -> DataFrame:
    """Complete syslog and auth events (both labelled ``syslog``)."""
    sys_lines = with_lower_line(clean_lines(lines.filter(F.col("source_name").isin("syslog", "auth"))))
    etype, sev = syslog_type(F.col("line"), F.col(LOWER_LINE))
    user, process, command = syslog_fields(F.col("line"), F.col(LOWER_LINE))
    return sys_lines.select(
        "hostname", "path", "inode", "line_no",
        F.lit("syslog").alias("source"),
        etype.alias("event_type"),
        sev.alias("severity"),
        user.alias("user"),
        process.alias("process"),
        command.alias("command"),
        F.col("line").alias("raw_log"),
    )


def shell_severity(line: Column) -> Column:
    """high for privileged or destructive commands, else medium (case-sensitive, untrimmed)."""
    high = F.lit(False)
    for p in SHELL_HIGH_PREFIXES:
        high = high | line.startswith(p)
    for s in SHELL_HIGH_SUBSTRINGS:
        high = high | line.contains(s)
    return F.when(high, F.lit("high")).otherwise(F.lit("medium"))


def shell_events(lines: DataFrame) -> DataFrame:
    """One ``command_execution`` event per shell-history line."""
    hist = clean_lines(lines.filter(F.col("source_name") == "bash_history"))
    return hist.select(
        "hostname", "path", "inode", "line_no",
        F.lit("bash_history").alias("source"),
        F.lit("command_execution").alias("event_type"),
        shell_severity(F.col("line")).alias("severity"),
        F.coalesce(F.col("username"), F.lit("")).alias("user"),
        F.lit("bash").alias("process"),
        F.col("line").alias("command"),
        F.col("line").alias("raw_log"),
    )


def generic_events(lines: DataFrame) -> DataFrame:
    """Lines of any other source as ``log_entry`` / ``info`` events named after the source."""
    other = clean_lines(lines.filter(~F.col("source_name").isin(*PARSED_SOURCES)))
    return other.select(
        "hostname", "path", "inode", "line_no",
        F.col("source_name").alias("source"),
        F.lit("log_entry").alias("event_type"),
        F.lit("info").alias("severity"),
        F.lit("").alias("user"),
        F.lit("").alias("process"),
        F.lit("").alias("command"),
        F.col("line").alias("raw_log"),
    )


# Lines of one day are worked on in so many parts.
DAY_PARTS = 16

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def iso_millis(ts: Column) -> Column:
    """A timestamp as ``YYYY-MM-DDTHH:MM:SS.mmmZ`` (the session runs in UTC)."""
    return F.date_format(ts, ISO_MILLIS)


def line_id(lines: DataFrame) -> Column:
    """128-bit hex id from the whole content of a line row; identical rows share it.

    Each column is written as its length, a colon and its text (length -1
    for null), so different rows never encode alike; timestamps are written
    as epoch microseconds, so the id does not depend on the session time
    zone.
    """
    parts = []
    for field in lines.schema.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            value = F.unix_micros(value.cast("timestamp"))
        text = value.cast("string")
        parts += [F.coalesce(F.length(text).cast("string"), F.lit("-1")), F.lit(":"), F.coalesce(text, F.lit(""))]
    return F.md5(F.concat(*parts))


def event_timestamp(ingested_at: Column | str | datetime | None) -> Column:
    """The stored ``timestamp``: ``ingested_at`` when given, else the row's ``landed_at``."""
    if ingested_at is None:
        return iso_millis(F.col("landed_at"))
    if isinstance(ingested_at, Column):
        return ingested_at
    if isinstance(ingested_at, datetime):
        return iso_millis(F.lit(ingested_at))
    return F.lit(ingested_at)


UNKNOWN_HOST = "unknown-host"


def origin_host(hostname: Column) -> Column:
    """The host an event came from; ``unknown-host`` when the line carries none."""
    return F.coalesce(hostname, F.lit(UNKNOWN_HOST))


def stamp_events(events: DataFrame, ingested_at: Column | str | datetime | None = None) -> DataFrame:
    """Stamp parsed events with their ingest time and origin host.

    ``timestamp`` becomes ``ingested_at`` (ISO text in milliseconds, UTC),
    or the row's ``landed_at`` when none is given; times written inside the
    lines are never read.  A missing ``hostname`` becomes ``unknown-host``.
    """
    return events.withColumn("timestamp", event_timestamp(ingested_at)).withColumn(
        "hostname", origin_host(F.col("hostname"))
    )


def normalize(
    lines: DataFrame,
    accounts: DataFrame,
    ingested_at: Column | str | datetime | None = None,
    keep: tuple[str, ...] = ("path", "inode", "line_no"),
) -> DataFrame:
    """Every cleaned line as one event, routed by source name.

    All sources are one projection over the lines, which are read once.
    Audit lines have their user ids looked up in the account directory; the
    others pass through that join without a match.  ``timestamp`` is
    ``ingested_at`` when given, else the row's ``landed_at``; times written
    inside lines are never read.  ``hostname`` is the row's host or
    ``unknown-host``.  The columns named in ``keep`` are carried through
    unchanged.
    """
    line, empty = F.col("line"), F.lit("")
    source = F.coalesce(F.col("source_name"), empty)
    is_audit = source == "auditd"
    is_sys = source.isin("syslog", "auth")
    is_shell = source == "bash_history"
    fields = audit_field_columns(F.when(is_audit, line))
    cleaned = clean_lines(lines).select("*", *fields)
    resolved = with_resolved_user(cleaned, accounts).withColumn(LOWER_LINE, F.when(is_sys, ascii_lower(line)))
    a_type, a_sev = audit_type(F.col("msg"))
    s_type, s_sev = syslog_type(line, F.col(LOWER_LINE))
    s_user, s_proc, s_cmd = syslog_fields(line, F.col(LOWER_LINE))

    def route(audit: Column, syslog: Column, shell: Column, other: Column) -> Column:
        return F.when(is_audit, audit).when(is_sys, syslog).when(is_shell, shell).otherwise(other)

    return resolved.select(
        event_timestamp(ingested_at).alias("timestamp"),
        origin_host(F.col("hostname")).alias("hostname"),
        route(F.lit("auditd"), F.lit("syslog"), F.lit("bash_history"), F.col("source_name")).alias("source"),
        route(a_type, s_type, F.lit("command_execution"), F.lit("log_entry")).alias("event_type"),
        route(a_sev, s_sev, shell_severity(line), F.lit("info")).alias("severity"),
        route(F.col("user"), s_user, F.coalesce(F.col("username"), empty), empty).alias("user"),
        route(audit_process(F.col("comm"), F.col("exe")), s_proc, F.lit("bash"), empty).alias("process"),
        route(audit_command(F.col("a0"), F.col("a1")), s_cmd, line, empty).alias("command"),
        line.alias("raw_log"),
        *keep,
    )


def line_event_ids(lines: DataFrame) -> DataFrame:
    """``_id`` and ``timestamp`` of the events that :func:`ingest_log_lines` makes of landed lines, without parsing them."""
    return lines.select(line_id(lines).alias("_id"), event_timestamp(None).alias("timestamp"))


def ingest_log_lines(
    lines: DataFrame,
    accounts: DataFrame,
    ingested_at: Column | str | datetime | None = None,
) -> DataFrame:
    """Normalise landed lines into events; re-shipped identical rows become one event.

    ``_id`` hashes the whole row to 128 bits, so it is unique over distinct
    rows and the same line always gets the same id.

    Equal rows are brought together by the day they landed and one of
    DAY_PARTS parts of it, so the events of a day lie together as well and can
    be written by day without being moved again.
    """
    part = F.pmod(F.xxhash64(*lines.columns), F.lit(DAY_PARTS))
    dealt = lines.withColumn("_day", F.to_date("landed_at")).withColumn("_part", part).repartition("_day", "_part")
    distinct = dealt.dropDuplicates().drop("_day", "_part")
    with_id = distinct.withColumn("_id", line_id(lines))
    events = normalize(with_id, accounts, ingested_at, keep=("_id", "path", "inode", "line_no"))
    return events.select("_id", *EVENT_FIELDS, "path", "inode", "line_no")
