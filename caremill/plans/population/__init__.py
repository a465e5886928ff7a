"""Enrollment data: the insurer's rosters and the population counts used as rate denominators."""
