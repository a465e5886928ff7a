"""Workforce data: provider employment, roles and activity."""
