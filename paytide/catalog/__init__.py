"""Product catalogue: daily feed ingestion, pricing, upserts and version history."""
