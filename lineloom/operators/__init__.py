"""DataFrame transformations for lineage, lineage history and the analyses built on them."""
