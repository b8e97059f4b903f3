"""Batch jobs that read sources, apply operators and write sinks. All are safe to rerun."""
