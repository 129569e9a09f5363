"""triplake: a Spark-native lake for monthly taxi-trip files.

It conforms drifting raw trip layouts to one contract (bronze), cleans and
labels trips while quarantining invalid ones with their reasons (silver and
rejects), builds daily, payment and hourly fact tables (gold), answers the
reports built on them, and reloads only the file periods whose files changed.

Sub-packages:

* ``functions`` - column expressions: the trip contract, file periods, code
  labels, quality rules and per-trip metrics.
* ``sources`` - reading trip layouts, landing listings and the control tables.
* ``operators`` - DataFrame transforms: cleaning, facts, reports, audits,
  ledger and run-log analysis, approximate statistics and models.
* ``plans`` - the lake and its load jobs: full rebuild, incremental refresh,
  stage runner.
* ``streaming`` - Structured Streaming versions of the loads and facts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
