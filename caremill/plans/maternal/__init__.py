"""Prenatal care and family planning."""
