"""orderlake: order-event analytics on Spark.

The library lands JSON order events from a broker log into raw tables, joins
them into an analysis-ready order model, runs data-quality and dashboard
reports over both, keeps versioned tables on isolated branches for
write-audit-publish changes, and repairs or replays event streams after a bad
producer release.  Every job is a DataFrame / Structured Streaming plan; see
README.md for the module map.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
