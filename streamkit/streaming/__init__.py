"""Structured Streaming jobs: topic loads with checkpoints, window counts, landing and publishing."""
