"""Operators that turn a document corpus into training data for language models.

Modules:
  mixing        mix sources to target weights by weighted sampling
  licenses      find license notices in documents
  html_text     main text of web pages
  url_rules     allow and block rules for URLs
  fingerprints  document sketches whose difference can be recovered
  perspectives  dialogues rendered from every participant's side
  nearest       exact top-k search by inner product
  near_copies   classes of exact and near copies
  quality       quality scores from word vectors and a small network
  packing       fixed-size token sequences
  byte_pairs    byte-pair encoding with a lexicon of frequent words, and decoding
  spelling      spelling variants grouped around their most frequent forms
  prefix_tree   openings that conversations share, and what sharing them saves
  automata      minimal automata over sorted sequences
  words         vectorised word hashes shared by the text operators
  queries       the operators applied to whole tables of a folder
"""
