"""unitledger: an equipment register (catalogue, staff, delivery notes, units) as Spark jobs.

The register answers who holds which unit and how much stock is free, loads new
batches with generated keys and integrity checks, and replays logs of issue and
return requests into an updated register with a receipt or a rejection for each.
"""

__all__ = ["schemas"]
