"""The player-impact model: features, data splits, scaling, training, scoring and explainability."""
