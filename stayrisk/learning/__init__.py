"""Components fitted on training data: preprocessing, classifiers, ensembles and clustering."""
