"""DataFrame-to-DataFrame building blocks: folds, features, scoring, metrics and blending."""
