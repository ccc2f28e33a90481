"""Operators that prepare text corpora for model training: filtering, deduplication, mixing
and packing of documents, each written to run over tables far larger than one machine."""
