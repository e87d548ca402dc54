"""Reference SQL for DuckDB, one ``.sql`` file per job it can state exactly.

Each file sits beside the jobs in this package and is named after the job it
checks.  The SQL reads views named after the tables (``log_records``,
``device_changes``, ``access_files``).  Jobs whose output holds decoded
payload text have no file: DuckDB cannot decode invalid UTF-8 with
replacement characters, so it cannot state their result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
