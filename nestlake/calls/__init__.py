"""Ingestion and analysis of contact-centre conversations from typed nested rows and raw JSON logs."""
