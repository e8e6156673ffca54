"""Schema inference, schema-on-read and drift detection for JSON with no declared schema.

The functions take a log DataFrame with the raw text of each line in ``line_text``.
"""
