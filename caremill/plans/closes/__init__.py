"""Daily and monthly closes, which orchestrate related jobs, and the report of pending loads."""
