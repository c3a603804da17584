"""Jobs that prepare text corpora for training language models.

- ``quality_rules``: rule cascade ordered by measured rejection per cost
- ``suffix_dedup``: byte strings that repeat anywhere, found by prefix doubling
- ``toxicity``: class-conditional Kneser-Ney models
- ``simhash``: near copies by fingerprints and multi-index hashing
- ``quality_crf``: line labels of a conditional random field, summed per document
- ``sentence_dedup``: runs of sentences that occur before
- ``url_filter``: address rules and character models of accepted and rejected URLs
- ``decontamination``: benchmark passages found by rare seeds and local alignment
- ``secrets``: credentials by pattern and by entropy
- ``mixing``: source mixtures by pivotal rounding
- ``line_dedup``: lines that many documents share, as bitmaps of kept lines
- ``whitening``: exact covariance of embeddings from bit planes, whitened components
- ``periodic_runs``: phrases repeated over and over
"""
