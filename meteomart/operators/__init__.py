"""DataFrame operators of the weather-sales workload."""
