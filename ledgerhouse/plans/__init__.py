"""Layer jobs (silver, gold, views, reports, pipeline) and the named queries."""
