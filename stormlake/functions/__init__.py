"""Column expressions: clocks, identifiers, text, fingerprints and domain rules."""

from stormlake.functions import hashing, ids, rules, text, time

__all__ = ["hashing", "ids", "rules", "text", "time"]
