"""The warehouse models: staging, enrichment, marts, reports, checks and the change feed."""
