"""Dental care: clinic activity and visit counts per completed treatment."""
