"""DataFrame -> DataFrame operators of the monitoring jobs."""
