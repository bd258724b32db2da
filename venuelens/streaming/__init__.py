"""Structured Streaming jobs: continuous load of landed pages, the newest
listing per id while sightings stream in, and a fetch-log monitor."""
