"""DataFrame-to-DataFrame transformations.

The operators share these schemas:

- adjacency: `page`, `links` (an array; null when the page has no adjacency list)
- state: adjacency plus `rank`
- ranks: `page`, `rank`
- edges: `src`, `dst`, one row per link, including duplicates and self-loops
"""
