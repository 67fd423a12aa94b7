"""The boosted-tree risk classifier and the headline tone models."""
