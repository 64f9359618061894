"""Group near duplicates with an exact Jaccard join on word shingles, prefix-filtered under several global orderings.

``shingles`` converts texts to sets and prefixes, ``meetings`` filters and verifies the pairs within a
bounded candidate group, and ``join`` is the Spark job that assigns documents to candidate groups.
"""
