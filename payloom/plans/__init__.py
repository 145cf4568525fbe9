"""Scheduler-agnostic batch jobs that load, repair and report on the event table."""
