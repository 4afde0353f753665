"""courtside: knockout-tournament analytics as Spark DataFrame jobs.

The package turns raw match feeds, player registries and ranking lists into a
stored table of scored match sides, and builds leaderboards, timelines,
rivalries, season grids, age cohorts and birthplace tables from it.

Layout:
    sources    reading feeds by column name, atomic publishing of outputs
    functions  column expressions (name normalisation, date parsing, labels)
    operators  reusable relational blocks (global numbering, running sums,
               as-of lookups, top-k, nearest-place search)
    plans      the batch jobs, one function per job
    streaming  Structured Streaming versions of ingest and scoring
"""

__version__ = "0.1.0"
