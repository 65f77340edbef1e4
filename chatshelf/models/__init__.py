"""Rating models trained on Spark, and loaders for pretrained language models."""
