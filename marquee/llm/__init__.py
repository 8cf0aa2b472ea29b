"""Preprocessing of text corpora and embeddings for language model training.

*Documents* are rows with an integer ``doc_id`` and a ``text``; *embeddings* have an integer
``vec_id`` and an array ``embedding``. All values are nullable and rows may be duplicated. When an
operator passes other columns through, its outputs overwrite input columns of the same name.
"""
