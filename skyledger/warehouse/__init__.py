"""Batch warehouse that loads CSV files into bronze tables, cleaned silver tables and a validated star schema."""
