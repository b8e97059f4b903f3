"""Vote-weighted approval of election candidates, measured from forum posts with Spark."""

__version__ = "0.1.0"
