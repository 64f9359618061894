"""Remove substrings that occur in earlier documents, using a distributed merge sort of suffixes.

``anchors`` selects the suffixes to sort, ``exchange`` partitions them, ``runs`` front-codes the
sorted runs, ``loser_trees`` merges those runs, and ``findings`` detects duplicates in the
merged order. ``dedup`` is the Spark job.
"""
