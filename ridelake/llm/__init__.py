"""Operators that prepare text corpora for language-model training: filters, de-duplication,
mixing, redaction, tokenisation and search. Each module holds one operator and the job that
applies it to a whole table. Nothing else in the library imports this package.
"""
