"""Detect and redact personally identifiable information (PII).

``strict`` defines patterns whose matches are always treated as PII. ``candidates`` generates many
more spans, ``boosting`` scores them, and ``redaction`` trains that model and applies it to documents.
``examples`` generates synthetic labelled sentences for users without annotated data.
"""
