"""Building blocks of the Structured Streaming jobs: endpoints, deduplication, counting and replay."""
