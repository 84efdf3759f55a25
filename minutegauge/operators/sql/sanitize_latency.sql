SELECT raw_latency_ms, latency_ms FROM {{tagged_events}}
