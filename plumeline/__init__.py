"""Leak and fault monitoring for methane sensor networks, built on Apache Spark."""

from plumeline.rules import Rules

__all__ = ["Rules"]
