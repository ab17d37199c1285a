"""The detection rules the jobs in this package run, written as constants.

Each mirrors a rule of the security team's catalog (names and alert texts
are the ones analysts see) and fixes its parameters, so a replay gives the
same alerts whatever version of the catalog is current.
"""

from __future__ import annotations

from vigil.operators.rules import FeedRule
from vigil.operators.windows import WindowSpec

# Failed logins from one source: more than 8 in 10 minutes, checked every minute.
SSH_BRUTEFORCE = FeedRule(
    name="ssh_bruteforce", filter_field="event_type", filter_values=("login_failed",),
    window=WindowSpec(600, 60), threshold=8, key_field="src_ip",
    short_desc="Brute force", desc="More than eight failed logins from one source in ten minutes.",
)

# Server errors across the app fleet: more than 40 in one hour.
SERVER_ERRORS = FeedRule(
    name="server_errors", filter_field="event_type", filter_values=("http_error", "app_exception"),
    window=WindowSpec(3600), threshold=40, topic="app-logs",
    short_desc="5xx storm", desc="Server errors across the fleet in one hour.",
)

# Any error on any topic: more than 30 in a minute, checked every 20 seconds.
ANY_ERROR_EVERYWHERE = FeedRule(
    name="any_error_everywhere", filter_field="event_type",
    filter_values=("login_failed", "conn_denied", "http_error"),
    window=WindowSpec(60, 20), threshold=30,
    short_desc="Noise", desc="Unkeyed sliding over all topics.", suppress=True,
)

# High-severity events on one host: more than 2 in half an hour.
HIGH_SEVERITY = FeedRule(
    name="high_severity", filter_field="severity", filter_values=("9", "10", "high"),
    window=WindowSpec(1800), threshold=2, key_field="host",
    short_desc="Severity", desc="High severity events on one host.",
)

# One account failing to log in: more than 3 in an hour, checked every 15 minutes.
PASSWORD_SPRAY = FeedRule(
    name="password_spray", filter_field="event_type", filter_values=("login_failed",),
    window=WindowSpec(3600, 900), threshold=3, key_field="user",
    short_desc=None, desc="Repeated failures for one account within an hour.",
)

# Requests for sensitive paths on one host: more than 3 in five minutes.
ADMIN_PROBE = FeedRule(
    name="admin_probe", filter_field="path", filter_values=("/admin", "/.env", "/wp-login.php"),
    window=WindowSpec(300), threshold=3, key_field="host",
    short_desc="Probe", desc="Requests for sensitive paths.",
)

# HTTP 500 read from the literal top-level key "http.status": more than 1 in ten minutes, every five.
DOTTED_FIELD = FeedRule(
    name="dotted_field", filter_field="http.status", filter_values=("500",),
    window=WindowSpec(600, 300), threshold=1,
    short_desc=None, desc="Field name with a dot.",
)

# Denied connections per destination port (22, "22" and 22.0 are different keys): more than 2 in five minutes.
DST_PORT_DENIED = FeedRule(
    name="dst_port_denied", filter_field="event_type", filter_values=("conn_denied",),
    window=WindowSpec(300), threshold=2, key_field="dst_port",
    short_desc=None, desc="Denied connections to one port.",
)

# Sudo bursts per host, sampling the first ten minutes of every twenty: more than 3.
SUDO_BURST = FeedRule(
    name="sudo_burst", filter_field="event_type", filter_values=("sudo",),
    window=WindowSpec(600, 1200), threshold=3, key_field="host",
    short_desc="Sudo", desc="Gapped sampling: first ten minutes of each twenty.",
)

# Denied or reset connections per source: more than 15 in two minutes, checked every 30 seconds.
PORT_SCAN = FeedRule(
    name="port_scan", filter_field="event_type", filter_values=("conn_denied", "conn_reset"),
    window=WindowSpec(120, 30), threshold=15, key_field="src_ip",
    short_desc="Scan", desc="Denied connections from one source in two minutes.", suppress=True,
)
