"""Training-data preparation: deduplication, quality rules, chat formatting, sharding,
packing, secret scans, source mixing, WARC archives and repeated-passage removal.

Every module takes DataFrames and returns DataFrames; ``reelbeam.llm.queries`` applies the
operators to the tables of a folder with production parameters.
"""
