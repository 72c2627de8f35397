"""quaystar: turn repeated snapshots of nested transit feeds into a star schema with Spark.

The library has four layers:

* ``functions``  - column expressions (wall-clock timestamps, surrogate keys, distances).
* ``operators``  - DataFrame -> DataFrame building blocks (unnesting, de-duplication,
  newest batch selection, insert-if-new, upsert, id assignment, constraint checks).
* ``sources``    - reading saved responses and stored tables, and the table folder
  that gives append / snapshot writes with check-then-commit semantics.
* ``plans``      - the transit jobs (bronze, silver, gold) and analyses built from them.
* ``streaming``  - the same jobs driven by Structured Streaming with checkpoints.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "specs", "session"]
