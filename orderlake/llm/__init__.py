"""Preparation of language-model training text: language, quality, repeats,
personal data, licences, archives, mixing, token counts, decontamination.

Every operator takes and returns DataFrames; ``queries`` applies them to the
tables of a data folder.
"""
