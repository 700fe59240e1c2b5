"""Operators that turn a document corpus into training data for language models.

Every operator takes a DataFrame and the names of the columns it reads, keeps no state between
runs, and treats a missing text as an empty one. ``queries`` applies each operator to the tables
of a warehouse folder.
"""
