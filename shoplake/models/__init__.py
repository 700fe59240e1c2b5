"""MLlib pipelines: purchase model, session clusters and basket rules."""
