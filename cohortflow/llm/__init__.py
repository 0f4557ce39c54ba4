"""Prepare text corpora for training language models.

| Module | What it does |
|---|---|
| `quality` | Filters out texts whose character or common-word distribution is atypical for a language |
| `line_dedup` | Removes boilerplate lines that repeat across many sites |
| `simhash` | Clusters near-duplicates by the Hamming distance between their fingerprints |
| `mixing` | Samples each source to its share of a word budget |
| `packing` | Tokenizes documents and packs them into context windows |
| `toxicity` | Scores clauses with a weighted finite-state grammar |
| `pii` | Masks personal data and terms that could reveal it |
| `licenses` | Detects licence notices and classifies them by family |
| `fingerprints` | Recovers the paragraphs that differ between two versions |
| `warc` | Reads and writes web archives |

Operators that add columns preserve all input columns, except that an output column replaces an
input column of the same name.
"""
