"""Models trained on the catalogue: prediction, clustering, nearest neighbours and association rules."""
