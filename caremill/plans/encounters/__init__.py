"""Enriched fact tables and volume reports for delivered services and referrals."""
