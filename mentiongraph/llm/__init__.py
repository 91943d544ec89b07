"""Preparing text corpora for language-model training.

Each module holds one job: quality rules, near and exact duplicate removal,
benchmark decontamination, language identification, tokenisation, packing
and chat formatting. ``queries`` applies them to the tables of a folder.
Nothing else in the library depends on this package.
"""
