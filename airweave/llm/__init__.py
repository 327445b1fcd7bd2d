"""Preparing text corpora and vectors for model training, at cluster scale.

One module per operation; :mod:`airweave.llm.queries` applies each of them to a
folder of tables.  Nothing outside this package imports it.
"""
