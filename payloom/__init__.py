"""Unify, validate, store and analyse card, transfer and bill payments on Apache Spark."""

__version__ = "0.1.0"
