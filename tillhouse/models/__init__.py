"""Machine learning models built on warehouse data. Training and scoring run on the cluster."""
