"""Syslog priority decoding: facility and severity numbers and their labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lograft.functions.text import as_col

# Severity labels by severity number 0-7 (RFC 3164 wording as log shippers print it).
SEVERITY_LABELS = (
    "Emergency", "Alert", "Critical", "Error", "Warning", "Notice", "Informational", "Debug",
)

# Facility labels by facility number 0-23, in the same shippers' wording.
FACILITY_LABELS = (
    "kernel", "user-level", "mail", "system", "security/authorization", "syslogd",
    "line printer", "network news", "UUCP", "clock", "security/authorization", "FTP",
    "NTP", "log audit", "log alert", "clock", "local0", "local1", "local2", "local3",
    "local4", "local5", "local6", "local7",
)

MAX_PRIORITY = 8 * len(FACILITY_LABELS) - 1


def priority_parts(priority: str | Column) -> dict[str, Column]:
    """Facility, severity and labels of a priority; NULL outside 0..191."""
    p = as_col(priority)
    valid = p.between(0, MAX_PRIORITY)
    facility = F.when(valid, F.shiftright(p, 3)).cast("int")
    severity = F.when(valid, F.pmod(p, F.lit(8))).cast("int")
    return {
        "facility": facility,
        "severity": severity,
        "facility_label": F.get(F.array(*[F.lit(x) for x in FACILITY_LABELS]), facility),
        "severity_label": F.get(F.array(*[F.lit(x) for x in SEVERITY_LABELS]), severity),
    }
