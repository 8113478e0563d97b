"""Query plan utilities shared by the operators: reliable checkpoints and skew-tolerant joins, ranking and pairing."""
