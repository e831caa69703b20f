"""PII detection in text using weak supervision (Ratner et al., NeurIPS 2016).

``patterns`` generates candidate spans and ``labelers`` votes on them. ``models`` estimates each
labeler's reliability without labelled data and trains a span classifier on the resulting soft
labels. ``detection`` runs the pipeline over a corpus.
"""
