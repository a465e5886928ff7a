"""Laboratory pipelines: test costs, order attribution and patient follow-up call lists."""
