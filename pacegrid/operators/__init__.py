"""Domain-independent DataFrame transforms: joins, ranking, geometry and models."""
