"""Query plan helpers that tolerate data skew and executor loss."""
