"""Pre-load checks on deliveries: file arrival, content inspection and column completeness."""
