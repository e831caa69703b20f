"""Self-join of documents on the Jaccard similarity of their word n-grams.

``chosen_path`` finds candidate groups using the MinHash sketches from ``shingles``. ``links``
verifies them exactly, using ``blocks`` to partition large groups. ``join`` runs the full pipeline.
"""
