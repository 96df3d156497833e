"""Preparing web text for language-model training: filters, near-duplicates, packing, archives.

Each module holds one operator on DataFrames and the job that applies it to a folder of tables.
Nothing outside this subpackage imports it.
"""
