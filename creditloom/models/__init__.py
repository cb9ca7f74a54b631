"""Model training and persistence: preprocessing, segmentation, classifiers and the model registry."""
