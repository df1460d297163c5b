"""Declarative data quality checks, quarantine handling and source data audits."""
