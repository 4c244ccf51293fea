"""staffline: Spark jobs for staffing-company workforce, recruiting and billing data.

The package is organised the way a Spark data team usually lays out a job library:

* ``functions`` – column expressions (cleaning, calendar, billing arithmetic, score labels);
* ``operators`` – reusable DataFrame operators (filters, top-1 per key, nearest-date matching,
  connected components, history tracking, data-quality checks);
* ``sources`` / ``sinks`` – readers for warehouse tables, CSV exports, seeds and workbooks, and
  writers for partitioned tables, keyed stream changelogs, accounting files and text reports;
* ``plans`` – end-to-end jobs (roster, recruiting, billing, materialised models, analytics);
* ``streaming`` – Structured Streaming jobs over dropped exports and portal events.

Every job is a lazy DataFrame plan; actions happen only in sinks and pipeline steps.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
