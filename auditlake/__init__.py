"""auditlake: security-event analytics, log normalisation and a schemaless
document store, written as PySpark DataFrame jobs.

The package is organised by kind of work:

* ``sources``    -- readers for landed tables, document bodies, dumps and spill files
* ``functions``  -- column expressions (filters, time parsing, severity levels)
* ``operators``  -- DataFrame-to-DataFrame jobs (log parsing, reports, tailing, store upkeep)
* ``plans``      -- multi-panel reports assembled from several operators in one plan
* ``streaming``  -- Structured Streaming versions of ingestion and live panels
"""

from auditlake.session import configure, work_dir

__all__ = ["configure", "work_dir"]
