"""Graph algorithms over edge tables, run as joins and aggregations with one materialized table per iteration."""
