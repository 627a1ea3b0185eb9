"""Data lineage and change history: loads, trip versions, restatements, refunds and resends."""
