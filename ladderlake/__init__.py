"""Spark jobs that load, model and analyse a creature catalogue and its monthly usage rankings."""

__version__ = "0.1.0"
