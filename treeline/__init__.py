"""treeline: analytics over version-controlled repositories on Spark.

The library reads the tables of a code-hosting service (repositories,
commits, file changes, stored file contents, push events, workspace indexes
and merge requests) and answers history, tree, merge and storage questions
with DataFrame jobs that partition and shuffle on Spark.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
