"""Where log lines come from: folder scans, executor-side URL fetches and mirror failover."""
