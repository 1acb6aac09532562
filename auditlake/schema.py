"""Column sets and fixed vocabularies of the security-event model."""

from pyspark.sql import types as T

# The nine fields of a security event, in stored order; `_id` comes first.
EVENT_FIELDS = (
    "timestamp",
    "hostname",
    "source",
    "event_type",
    "severity",
    "user",
    "process",
    "command",
    "raw_log",
)
EVENT_COLUMNS = ("_id",) + EVENT_FIELDS

EVENT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EVENT_COLUMNS])

# Event types that make up the authentication panel of the dashboard.
AUTH_TYPES = (
    "ssh_login",
    "sudo_command",
    "user_login",
    "user_logout",
    "auth_failure",
    "ssh_failed_login",
    "ssh_disconnect",
)
# The 24-hour report's authentication panel uses only these five.
DAILY_AUTH_TYPES = ("ssh_login", "sudo_command", "user_login", "user_logout", "auth_failure")

# Severity values the summary counts as critical.
CRITICAL_LEVELS = ("high", "critical")

# Normalised severity levels; anything else is shown as info.
SEVERITY_LEVELS = ("critical", "high", "medium", "low")

LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_name", T.StringType(), True),
        T.StructField("hostname", T.StringType(), True),
        T.StructField("username", T.StringType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("inode", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)
