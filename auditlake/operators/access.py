"""Who used which account, and who may have misused one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.events import event_time
from auditlake.operators.detections import guessed_logins
from auditlake.operators.logs import UNKNOWN_HOST
from auditlake.session import work_dir

LOGIN_TYPES = ("ssh_login", "user_login")
# What sshd writes of a login or an attempt: "... for [invalid user ]NAME from ADDRESS port N".
# The address is the last one, as a client can choose a name that looks like one.
FROM_ADDRESS = r"(?s)^(.*) from (\S+) port "


def account_review(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Every account that a host's directory lists or that events name, and when it was last used.

    An account is a host with a user name, compared exactly; no name is no
    account.  ``uids`` is empty for one that its host does not list, ``events``
    is 0 for one never used.
    """
    at = event_time("timestamp")
    used = (
        events.where("user != ''")
        .groupBy(F.coalesce("hostname", F.lit("unknown")).alias("hostname"), "user")
        .agg(
            F.count("*").alias("events"),
            F.max(at).alias("last_used"),
            F.max(F.when(F.col("event_type").isin(*LOGIN_TYPES), at)).alias("last_login"),
        )
    )
    listed = accounts.where("name != ''").groupBy("hostname", F.col("name").alias("user"))
    listed = listed.agg(F.array_sort(F.collect_set("uid")).alias("uids"))
    return listed.join(used, ["hostname", "user"], "full").select(
        "hostname", "user",
        F.coalesce("uids", F.array().cast("array<int>")).alias("uids"),
        F.coalesce("events", F.lit(0)).alias("events"),
        "last_used", "last_login",
    )


def attack_addresses(events: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Addresses from which the passwords of at least ``min_accounts`` accounts were tried.

    Addresses and account names are read from the log line, as the ``user``
    column cuts names short.  ``logins`` counts the logins from the address
    that succeeded, for any account and at any time; one is a reason to act.
    """
    part = lambda group: F.regexp_extract("raw_log", FROM_ADDRESS, group)
    tried = F.col("event_type") == "ssh_failed_login"
    before = F.col("before")
    account = F.regexp_replace(F.expr("substring(before, locate(' for ', before) + 5)"), "^invalid user ", "")
    seen = (
        events.where(F.col("event_type").isin("ssh_login", "ssh_failed_login"))
        .select("event_type", "hostname", "timestamp", part(1).alias("before"), part(2).alias("address"))
        .where((F.col("address") != "") & before.contains(" for "))
    )
    attempt = lambda value: F.when(tried, value)
    return (
        seen.groupBy("address")
        .agg(
            F.count_if(tried).alias("attempts"),
            F.count_distinct(attempt(account)).alias("accounts"),
            F.count_distinct(attempt(F.coalesce("hostname", F.lit("unknown")))).alias("hosts"),
            F.min(attempt(event_time("timestamp"))).alias("first_attempt"),
            F.max(attempt(event_time("timestamp"))).alias("last_attempt"),
            F.count_if(~tried).alias("logins"),
        )
        .where(F.col("accounts") >= min_accounts)
    )


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table on shared storage, so that each round starts from files, not from all rounds before."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def breach_reach(events: DataFrame, min_failures: int = 3, hours: int = 24) -> DataFrame:
    """Hosts and users that an intruder may have reached after a guessed login, and since when.

    A guessed login (see :func:`auditlake.operators.detections.guessed_logins`)
    exposes its host and its user.  From then on each later ssh login of an
    exposed user exposes the host, and each later one on an exposed host
    exposes the user.  ``login_id`` is the login that did so first, the
    smallest id among several at one time.  Logins without a readable time, a
    user or a known host say nothing about the way and are left out.

    Each round follows the logins of what the round before has newly exposed,
    or exposed earlier than known; there are as many rounds as the longest way
    has logins.
    """
    known = (F.col("user") != "") & ~F.col("hostname").isin("", UNKNOWN_HOST)
    logins = events.where((F.col("event_type") == "ssh_login") & known).select(
        F.struct(event_time("timestamp").alias("time"), F.col("_id").alias("login_id")).alias("since"),
        F.struct(F.lit("user").alias("kind"), F.col("user").alias("name")).alias("user"),
        F.struct(F.lit("host").alias("kind"), F.col("hostname").alias("name")).alias("host"),
    )
    logins = _written(logins.where("since.time IS NOT NULL"), "logins")
    way = lambda by, node: F.struct(F.col(by).alias("by"), F.col(node).alias("node"))
    ways = logins.select("since", F.explode(F.array(way("user", "host"), way("host", "user"))).alias("way"))
    ways = ways.select("way.by", "way.node", "since")

    guessed = guessed_logins(events, min_failures, hours).select("_id")
    starts = logins.join(guessed, F.col("since.login_id") == F.col("_id"), "left_semi")
    first = lambda found: found.groupBy("node").agg(F.min("since").alias("since"))
    exposed = _written(first(starts.select(F.explode(F.array("user", "host")).alias("node"), "since")), "exposed")
    news = exposed
    while not news.isEmpty():
        sources = news.select(F.col("node").alias("by"), F.col("since.time").alias("start"))
        found = first(ways.join(sources, "by").where("since.time > start"))
        old = exposed.withColumnRenamed("since", "old")
        better = F.col("old").isNull() | (F.col("since") < F.col("old"))
        news = _written(found.join(old, "node", "left").where(better).select("node", "since"), "newly-exposed")
        exposed = _written(first(exposed.unionAll(news)), "exposed")
    return exposed.select("node.kind", "node.name", F.col("since.time").alias("exposed_from"), "since.login_id")
