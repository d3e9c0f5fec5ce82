"""Text preprocessing for language model training: filtering, deduplication, tokenization and sequence packing.

Nothing else in the library depends on this package. Unless documented otherwise, each operator returns one row per
input row and preserves the input columns, overwriting any that share a name with its output columns.
"""
