"""DataFrame operators: series primitives, features, labels, metrics and models."""
