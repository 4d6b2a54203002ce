"""DataFrame transformations for ingestion, feature computation and serving."""
