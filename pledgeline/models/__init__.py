"""Prediction, segmentation and theme extraction. All training and scoring runs as Spark jobs."""
