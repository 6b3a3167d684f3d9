"""Schedule analytics on Spark.

Reports on a university's class and exam schedules, built from the raw
delimited exports a registrar hands over (or from a typed extract): enrollment
per building and semester, course demand, the top department of each year,
unused seats per building, the busiest lecture hour of each weekday and exam
counts per building and start time, plus the audits, planning tables and
incremental (streaming) versions around them.

Every report is a chain of ``DataFrame -> DataFrame`` steps written with
built-in Spark expressions, so Catalyst prunes columns, pushes filters into
the Parquet scan and runs partial aggregation before each shuffle.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
