"""Structured Streaming jobs: live detection, loaders and replays."""
