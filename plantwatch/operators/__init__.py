"""DataFrame -> DataFrame operators of the monitoring job and its analyses."""
