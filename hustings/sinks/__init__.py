"""Output sinks: the post store, the dashboard, databases and reports."""
