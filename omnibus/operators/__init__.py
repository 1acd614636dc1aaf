"""DataFrame operators grouped by subject: catalogue, arrivals, board, alerts, lookups,
geometry, messages and quality."""
