"""Domain logic for the music catalogues: modeling, reports and reconciliation over DataFrames.

Flat inputs are typed tables. Nested inputs are trusted documents or tables modeled from them.
"""
