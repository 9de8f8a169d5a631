"""Structured Streaming jobs: purchases, stock counts and ratings read as
streams, with exactly-once results kept in sink tables under the shared state
folder. Every job resumes from its checkpoint after a stop."""
