"""Preparing text for language-model training: filtering, deduplication, formatting, tokens.

Every operator takes a DataFrame of documents and the names of its id and text columns,
reads only those columns, and returns its own columns, so further columns of the input
never clash with them. ``entries`` applies the operators to a folder of tables.
"""
