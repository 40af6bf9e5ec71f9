"""Structured Streaming jobs over sightings arriving in receipt order."""
