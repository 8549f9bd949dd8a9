"""Models for feature scaling, regime clustering and direction classification."""
