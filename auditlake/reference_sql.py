"""Reference SQL kept beside the jobs it describes.

Some jobs have a plain SQL statement of what they return, written for
DuckDB over the same tables registered as views under their table names.
The tests run both and compare.  Each statement lives in ``<name>.sql``
next to the module that implements the job.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = (
    "auditlake.operators",
    "auditlake.plans",
    "auditlake.streaming",
)


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    for package in PACKAGES:
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate.read_text(encoding="utf-8")
    raise KeyError(name)
