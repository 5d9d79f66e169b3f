"""Catalogue load pipeline that transforms raw records into four tables and three views."""
