"""Price models: MLlib training, scoring, evaluation and persistence."""
