"""Preparing text collections for language-model training: filtering, deduplication, mixing, packing and placement.

Every operator takes and returns DataFrames. Work that columns cannot express runs on
Arrow batches inside Spark tasks; what a task holds is bounded by a block or fragment
size, never by the size of a group.
"""
