"""Training-data operators: extraction, cleaning, duplicate removal, tokenizing and sharding of text corpora."""
