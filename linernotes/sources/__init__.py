"""Readers for exports, delivered files and change feeds."""
