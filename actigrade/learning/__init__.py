"""Training, persistence and inference for boosted trees, random forests, linear models and stacked ensembles."""
