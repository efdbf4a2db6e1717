"""DataFrame operators: sessionization, per-click history, dedup, reports and documents."""
