"""Operators that prepare text for language-model training.

Deduplication (repeated passages, SimHash groups), fingerprints, toxicity and
quality scoring, benchmark decontamination, personal data, web archives,
packing into training windows and packed token files.  Each module holds one
operator and the job that applies it to the ``documents`` or ``pages`` table
of a data folder.
"""
